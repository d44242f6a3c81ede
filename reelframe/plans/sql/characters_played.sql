-- Character names parsed from credit cells holding a JSON array of strings.
WITH c AS (
  SELECT DISTINCT tconst, ordering, nconst, characters FROM title_principals
  WHERE characters IS NOT NULL AND characters <> '\N'
), v AS (
  SELECT * FROM c WHERE json_valid(characters) AND json_type(characters::JSON) = 'ARRAY'
)
SELECT v.tconst, v.ordering, v.nconst, cast(e.key AS INTEGER) + 1 AS position,
       e.value ->> '$' AS character
FROM v, json_each(v.characters::JSON) e
WHERE NOT EXISTS (SELECT 1 FROM json_each(v.characters::JSON) x WHERE x.type <> 'VARCHAR')
