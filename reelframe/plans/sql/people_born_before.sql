-- People born before 1901, no lower bound.
SELECT nullif(primaryName, '\N') AS primaryName, birthYear
FROM name_basics
WHERE birthYear < 1901
