-- Titles joined to ratings.
SELECT b.tconst, nullif(b.primaryTitle, '\N') AS primaryTitle, r.averageRating
FROM title_basics b JOIN title_ratings r USING (tconst)
