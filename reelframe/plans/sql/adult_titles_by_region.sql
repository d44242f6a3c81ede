-- Alias rows of adult titles per region, the 100 largest regions.
SELECT a.region AS region, count(*) AS count
FROM title_akas a
JOIN title_basics b ON b.tconst = a.titleId
WHERE b.isAdult = 1 AND nullif(a.region, '\N') IS NOT NULL
GROUP BY a.region
ORDER BY count DESC, region ASC
LIMIT 100
