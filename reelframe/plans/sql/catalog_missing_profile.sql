-- Missing cells per column of the seven catalog tables.
WITH cells AS (
  SELECT 'title_basics' AS table_name, unnest(['tconst','titleType','primaryTitle','originalTitle','isAdult','startYear','endYear','runtimeMinutes','genres']) AS column_name,
         unnest([tconst, titleType, primaryTitle, originalTitle, cast(isAdult AS VARCHAR), cast(startYear AS VARCHAR), cast(endYear AS VARCHAR), cast(runtimeMinutes AS VARCHAR), genres]) AS v
  FROM title_basics
  UNION ALL
  SELECT 'title_ratings', unnest(['tconst','averageRating','numVotes']),
         unnest([tconst, cast(averageRating AS VARCHAR), cast(numVotes AS VARCHAR)]) FROM title_ratings
  UNION ALL
  SELECT 'title_akas', unnest(['titleId','ordering','title','region','language','types','attributes','isOriginalTitle']),
         unnest([titleId, cast(ordering AS VARCHAR), title, region, language, types, attributes, cast(isOriginalTitle AS VARCHAR)]) FROM title_akas
  UNION ALL
  SELECT 'name_basics', unnest(['nconst','primaryName','birthYear','deathYear','primaryProfession','knownForTitles']),
         unnest([nconst, primaryName, cast(birthYear AS VARCHAR), cast(deathYear AS VARCHAR), primaryProfession, knownForTitles]) FROM name_basics
  UNION ALL
  SELECT 'title_principals', unnest(['tconst','ordering','nconst','category','job','characters']),
         unnest([tconst, cast(ordering AS VARCHAR), nconst, category, job, characters]) FROM title_principals
  UNION ALL
  SELECT 'title_episode', unnest(['tconst','parentTconst','seasonNumber','episodeNumber']),
         unnest([tconst, parentTconst, cast(seasonNumber AS VARCHAR), cast(episodeNumber AS VARCHAR)]) FROM title_episode
  UNION ALL
  SELECT 'title_crew', unnest(['tconst','directors','writers']), unnest([tconst, directors, writers]) FROM title_crew
)
SELECT table_name, column_name, count(*) AS row_count,
       sum(CASE WHEN v IS NULL OR v = '\N' THEN 1 ELSE 0 END) AS missing_count
FROM cells GROUP BY table_name, column_name
