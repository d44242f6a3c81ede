-- People born before 1901.
SELECT nconst, birthYear FROM name_basics WHERE birthYear < 1901
