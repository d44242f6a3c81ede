-- Start year as text and back.
SELECT tconst, cast(startYear AS VARCHAR) AS year_text, startYear AS year_again FROM title_basics
