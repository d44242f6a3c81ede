-- Episode and season counts per series id.
SELECT e.parentTconst, nullif(b.primaryTitle, '\N') AS primaryTitle,
       count(*) AS episode_count, count(DISTINCT e.seasonNumber) AS season_count,
       max(e.episodeNumber) AS max_episode
FROM title_episode e JOIN title_basics b ON b.tconst = nullif(e.parentTconst, '\N')
GROUP BY e.parentTconst, b.primaryTitle
