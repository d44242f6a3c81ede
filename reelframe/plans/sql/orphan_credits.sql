-- Credits pointing at a person or title missing from the catalog.
WITH c AS (SELECT DISTINCT tconst, ordering, nconst FROM title_principals)
SELECT c.tconst, c.ordering, c.nconst,
       CASE WHEN n.nconst IS NULL AND b.tconst IS NULL THEN 'both'
            WHEN n.nconst IS NULL THEN 'person' ELSE 'title' END AS missing
FROM c
LEFT JOIN name_basics n ON n.nconst = c.nconst
LEFT JOIN title_basics b ON b.tconst = c.tconst
WHERE n.nconst IS NULL OR b.tconst IS NULL
