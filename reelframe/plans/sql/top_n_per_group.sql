-- Five best-rated titles per title type.
SELECT titleType, tconst, rank FROM (
  SELECT nullif(b.titleType, '\N') AS titleType, b.tconst,
         cast(row_number() OVER (PARTITION BY nullif(b.titleType, '\N')
                                 ORDER BY r.averageRating DESC NULLS LAST, b.tconst) AS INTEGER) AS rank
  FROM title_basics b JOIN title_ratings r USING (tconst)
) WHERE rank <= 5
