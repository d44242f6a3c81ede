-- Top titles per decade written as gzip CSV and read back.
SELECT str_decade, primaryTitle, top FROM (
  SELECT cast(b.startYear - b.startYear % 10 AS VARCHAR) || '-s' AS str_decade,
         nullif(b.primaryTitle, '\N') AS primaryTitle,
         cast(row_number() OVER (PARTITION BY b.startYear - b.startYear % 10
                                 ORDER BY r.averageRating DESC NULLS LAST, b.tconst) AS INTEGER) AS top
  FROM title_basics b JOIN title_ratings r ON r.tconst = b.tconst
  WHERE b.startYear > 0
) WHERE top <= 10
