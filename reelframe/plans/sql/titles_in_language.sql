-- Alias rows in Ukrainian: exact, case-sensitive match on language.
SELECT nullif(title, '\N') AS title, nullif(language, '\N') AS language
FROM title_akas
WHERE language = 'uk'
