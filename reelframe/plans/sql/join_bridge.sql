-- Credits resolved against people and titles.
SELECT p.tconst, p.nconst, nullif(n.primaryName, '\N') AS primaryName,
       nullif(b.primaryTitle, '\N') AS primaryTitle
FROM title_principals p
JOIN name_basics n ON n.nconst = nullif(p.nconst, '\N')
JOIN title_basics b ON b.tconst = p.tconst
