-- The 100 people on the most distinct titles.
WITH c AS (
  SELECT nconst, count(DISTINCT tconst) AS title_count
  FROM title_principals WHERE nullif(nconst, '\N') IS NOT NULL GROUP BY nconst
), r AS (
  SELECT cast(row_number() OVER (ORDER BY title_count DESC, nconst) AS INTEGER) AS rank,
         nconst, title_count FROM c
)
SELECT r.rank, r.nconst, nullif(n.primaryName, '\N') AS primaryName, r.title_count
FROM r LEFT JOIN name_basics n ON n.nconst = r.nconst
WHERE r.rank <= 100
