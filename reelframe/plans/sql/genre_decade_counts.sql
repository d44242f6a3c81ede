-- Titles per single genre and decade.
WITH g AS (
  SELECT DISTINCT tconst, startYear - startYear % 10 AS decade, item AS genre
  FROM (SELECT tconst, startYear, unnest(string_split(nullif(genres, '\N'), ',')) AS item
        FROM title_basics WHERE startYear > 0)
  WHERE item <> ''
)
SELECT genre, decade, count(*) AS title_count FROM g GROUP BY genre, decade
