-- Up to three titles per genres string and rating.
SELECT genres, averageRating, tconst, rank FROM (
  SELECT nullif(b.genres, '\N') AS genres, r.averageRating, b.tconst,
         cast(row_number() OVER (PARTITION BY nullif(b.genres, '\N'), r.averageRating
                                 ORDER BY b.tconst) AS INTEGER) AS rank
  FROM title_basics b JOIN title_ratings r USING (tconst)
) WHERE rank <= 3
