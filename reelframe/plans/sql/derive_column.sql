-- Titles with their decade.
SELECT tconst, startYear, CASE WHEN startYear > 0 THEN startYear - startYear % 10 END AS decade
FROM title_basics
