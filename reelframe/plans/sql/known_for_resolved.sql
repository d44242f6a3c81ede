-- Known-for lists resolved to title names, with positions.
WITH items AS (
  SELECT nconst, item AS tconst,
         cast(row_number() OVER (PARTITION BY nconst ORDER BY idx) AS INTEGER) AS position
  FROM (SELECT nconst, unnest(string_split(nullif(knownForTitles, '\N'), ',')) AS item,
               unnest(range(1, len(string_split(nullif(knownForTitles, '\N'), ',')) + 1)) AS idx
        FROM name_basics)
  WHERE item <> ''
)
SELECT i.nconst, i.position, i.tconst, nullif(b.primaryTitle, '\N') AS primaryTitle
FROM items i JOIN title_basics b ON b.tconst = i.tconst
