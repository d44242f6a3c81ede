-- Episodes numbered above zero per series title text, the 50 largest.
SELECT nullif(b.primaryTitle, '\N') AS primaryTitle, count(*) AS episode_count
FROM title_episode e
JOIN title_basics b ON b.tconst = nullif(e.parentTconst, '\N')
WHERE e.episodeNumber > 0
GROUP BY nullif(b.primaryTitle, '\N')
ORDER BY episode_count DESC, primaryTitle ASC NULLS LAST
LIMIT 50
