-- People born from 1801 to 1900.
SELECT nconst, nullif(primaryName, '\N') AS primaryName, birthYear
FROM name_basics WHERE birthYear BETWEEN 1801 AND 1900
