-- Decade by arithmetic.
SELECT tconst, startYear - startYear % 10 AS decade FROM title_basics WHERE startYear > 0
