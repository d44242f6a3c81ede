-- The 100 best-rated titles overall.
SELECT * FROM (
  SELECT cast(row_number() OVER (ORDER BY r.averageRating DESC, r.numVotes DESC NULLS LAST, r.tconst) AS INTEGER) AS rank,
         r.tconst, nullif(b.primaryTitle, '\N') AS primaryTitle, r.averageRating, r.numVotes
  FROM title_ratings r JOIN title_basics b ON b.tconst = r.tconst
  WHERE r.averageRating IS NOT NULL
) WHERE rank <= 100
