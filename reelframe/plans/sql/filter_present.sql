-- Credits with a characters cell.
SELECT tconst, ordering, nullif(nconst, '\N') AS nconst, characters
FROM title_principals WHERE nullif(characters, '\N') IS NOT NULL
