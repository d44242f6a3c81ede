-- title_basics as read back from its gzip TSV dump with \N as NULL.
SELECT tconst, nullif(titleType, '\N') AS titleType, nullif(primaryTitle, '\N') AS primaryTitle,
       nullif(originalTitle, '\N') AS originalTitle, isAdult, startYear, endYear, runtimeMinutes,
       nullif(genres, '\N') AS genres
FROM title_basics
