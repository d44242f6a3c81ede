WITH used AS (
  SELECT 'title_ratings.tconst' AS reference, tconst AS id FROM title_ratings
  UNION ALL SELECT 'title_akas.titleId', titleId FROM title_akas
  UNION ALL SELECT 'title_principals.tconst', tconst FROM title_principals
  UNION ALL SELECT 'title_episode.tconst', tconst FROM title_episode
  UNION ALL SELECT 'title_episode.parentTconst', parentTconst FROM title_episode
  UNION ALL SELECT 'title_crew.tconst', tconst FROM title_crew
  UNION ALL SELECT 'name_basics.knownForTitles', unnest(string_split(knownForTitles, ',')) FROM name_basics
  UNION ALL SELECT 'title_principals.nconst', nconst FROM title_principals
  UNION ALL SELECT 'title_crew.directors', unnest(string_split(directors, ',')) FROM title_crew
  UNION ALL SELECT 'title_crew.writers', unnest(string_split(writers, ',')) FROM title_crew),
known AS (SELECT tconst AS id FROM title_basics UNION SELECT nconst FROM name_basics)
SELECT reference, count(*) AS reference_count,
       count(*) FILTER (WHERE id NOT IN (FROM known)) AS dangling_count,
       count(DISTINCT id) FILTER (WHERE id NOT IN (FROM known)) AS dangling_ids
FROM used WHERE id <> '\N' AND id <> ''
GROUP BY reference
