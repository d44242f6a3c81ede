-- Episodes joined to their series.
SELECT e.tconst, e.parentTconst, nullif(b.primaryTitle, '\N') AS seriesTitle
FROM title_episode e JOIN title_basics b ON b.tconst = nullif(e.parentTconst, '\N')
