-- Titles per decade label.
SELECT cast(startYear - startYear % 10 AS VARCHAR) || '-s' AS str_decade, count(*) AS title_count
FROM title_basics WHERE startYear > 0 GROUP BY 1
