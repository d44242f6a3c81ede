-- Alias rows per region, largest first.
SELECT region, count(*) AS count FROM title_akas WHERE nullif(region, '\N') IS NOT NULL
GROUP BY region ORDER BY count DESC, region
