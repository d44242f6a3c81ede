-- Each director's titles from the comma-joined crew lists.
WITH d AS (
  SELECT DISTINCT tconst, item AS nconst
  FROM (SELECT tconst, unnest(string_split(nullif(directors, '\N'), ',')) AS item FROM title_crew)
  WHERE item <> ''
)
SELECT d.nconst, nullif(n.primaryName, '\N') AS primaryName, d.tconst,
       nullif(b.primaryTitle, '\N') AS primaryTitle, b.startYear
FROM d JOIN name_basics n ON n.nconst = d.nconst JOIN title_basics b ON b.tconst = d.tconst
