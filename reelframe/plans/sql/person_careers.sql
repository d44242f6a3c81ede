WITH credits AS (
  SELECT DISTINCT p.nconst, p.tconst, nullif(p.category, '\N') AS category
  FROM title_principals p JOIN title_basics USING (tconst) JOIN name_basics USING (nconst)),
ranked AS (
  SELECT nconst, category, row_number() OVER (PARTITION BY nconst ORDER BY count(*) DESC, category) AS place
  FROM credits WHERE category IS NOT NULL GROUP BY nconst, category),
careers AS (
  SELECT nconst, count(*) AS title_count, min(startYear) AS first_year, max(startYear) AS last_year,
         sum(CAST(averageRating AS DOUBLE) * numVotes) FILTER (WHERE numVotes > 0)
           / sum(numVotes) FILTER (WHERE numVotes > 0 AND averageRating IS NOT NULL) AS weighted_rating
  FROM (SELECT DISTINCT nconst, tconst FROM credits)
  JOIN title_basics USING (tconst) LEFT JOIN title_ratings USING (tconst)
  GROUP BY nconst)
SELECT nconst, nullif(primaryName, '\N') AS primaryName, title_count, first_year, last_year,
       category AS main_category, weighted_rating
FROM careers JOIN name_basics USING (nconst)
LEFT JOIN (SELECT nconst, category FROM ranked WHERE place = 1) USING (nconst)
