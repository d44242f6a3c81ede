-- Titles of any type running longer than 120 minutes.
SELECT nullif(primaryTitle, '\N') AS primaryTitle, runtimeMinutes
FROM title_basics
WHERE runtimeMinutes > 120
