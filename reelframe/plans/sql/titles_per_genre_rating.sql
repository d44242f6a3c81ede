-- Up to ten titles per (whole genres string, exact rating), by tconst.
SELECT genres, primaryTitle, ng FROM (
  SELECT nullif(b.genres, '\N') AS genres, nullif(b.primaryTitle, '\N') AS primaryTitle,
         cast(row_number() OVER (PARTITION BY nullif(b.genres, '\N'), r.averageRating
                                 ORDER BY b.tconst) AS INTEGER) AS ng
  FROM title_basics b JOIN title_ratings r ON r.tconst = b.tconst
) WHERE ng <= 10
