-- Credits naming a character, with inner matches on person and title.
SELECT nullif(n.primaryName, '\N') AS primaryName,
       nullif(b.primaryTitle, '\N') AS primaryTitle,
       p.characters
FROM title_principals p
JOIN name_basics n ON n.nconst = nullif(p.nconst, '\N')
JOIN title_basics b ON b.tconst = p.tconst
WHERE nullif(p.characters, '\N') IS NOT NULL
