-- Distinct adult titles per region.
SELECT a.region, count(DISTINCT a.titleId) AS title_count
FROM title_akas a JOIN title_basics b ON b.tconst = a.titleId
WHERE b.isAdult = 1 AND nullif(a.region, '\N') IS NOT NULL
GROUP BY a.region
