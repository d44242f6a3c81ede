-- First three digits of the start year.
SELECT tconst, substring(cast(startYear AS VARCHAR), 1, 3) AS century_digits FROM title_basics
