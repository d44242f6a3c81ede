-- Numbered episodes per series id.
SELECT nullif(parentTconst, '\N') AS parentTconst, count(episodeNumber) AS numbered
FROM title_episode GROUP BY 1
