-- Decade labels.
SELECT tconst, cast(startYear - startYear % 10 AS VARCHAR) || '-s' AS str_decade
FROM title_basics WHERE startYear > 0
