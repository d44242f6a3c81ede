-- Movies longer than two hours.
SELECT tconst, nullif(primaryTitle, '\N') AS primaryTitle, runtimeMinutes
FROM title_basics WHERE titleType = 'movie' AND runtimeMinutes > 120
