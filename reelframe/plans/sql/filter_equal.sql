-- Movies.
SELECT tconst, nullif(primaryTitle, '\N') AS primaryTitle FROM title_basics WHERE titleType = 'movie'
