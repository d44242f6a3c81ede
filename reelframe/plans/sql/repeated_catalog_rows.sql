-- Rows stored more than once in the alias and credit tables.
SELECT 'title_akas' AS table_name, titleId AS tconst, ordering, count(*) AS copies
FROM title_akas GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'title_principals', tconst, ordering, count(*)
FROM title_principals GROUP BY ALL HAVING count(*) > 1
