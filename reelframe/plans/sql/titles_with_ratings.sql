-- Titles joined to their ratings.
SELECT b.tconst, nullif(b.primaryTitle, '\N') AS primaryTitle,
       nullif(b.titleType, '\N') AS titleType, b.startYear, r.averageRating, r.numVotes
FROM title_basics b JOIN title_ratings r ON r.tconst = b.tconst
