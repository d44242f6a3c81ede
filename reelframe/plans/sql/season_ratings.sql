SELECT e.parentTconst, e.seasonNumber, any_value(nullif(s.primaryTitle, '\N')) AS series_title,
       count(*) AS episode_count, count(r.averageRating) AS rated_count,
       avg(CAST(r.averageRating AS DOUBLE)) AS average_rating,
       first(e.tconst ORDER BY r.averageRating DESC, r.numVotes DESC NULLS LAST, e.tconst)
         FILTER (WHERE r.averageRating IS NOT NULL) AS best_episode
FROM title_episode e
LEFT JOIN title_ratings r USING (tconst)
LEFT JOIN title_basics s ON s.tconst = e.parentTconst
WHERE e.parentTconst <> '\N' AND e.seasonNumber IS NOT NULL
GROUP BY ALL
