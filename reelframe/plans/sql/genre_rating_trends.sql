SELECT genre, CAST(startYear - startYear % 10 AS INTEGER) AS decade, count(*) AS title_count,
       avg(CAST(averageRating AS DOUBLE)) AS average_rating,
       sum(CAST(averageRating AS DOUBLE) * numVotes) FILTER (WHERE numVotes > 0)
         / sum(numVotes) FILTER (WHERE numVotes > 0) AS weighted_rating
FROM (SELECT DISTINCT tconst, startYear, averageRating, numVotes, unnest(string_split(genres, ',')) AS genre
      FROM title_basics JOIN title_ratings USING (tconst)
      WHERE averageRating IS NOT NULL AND startYear > 0 AND genres <> '\N')
WHERE genre <> ''
GROUP BY ALL
