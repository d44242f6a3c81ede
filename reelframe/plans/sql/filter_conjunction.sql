-- Alias rows with a region whose title is adult.
SELECT a.titleId, a.ordering, a.region
FROM title_akas a JOIN title_basics b ON b.tconst = a.titleId
WHERE nullif(a.region, '\N') IS NOT NULL AND b.isAdult = 1
