-- Alias rows per region.
SELECT region, count(*) AS count FROM title_akas WHERE nullif(region, '\N') IS NOT NULL GROUP BY region
