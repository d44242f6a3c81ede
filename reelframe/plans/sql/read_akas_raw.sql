-- The alias table as stored.
SELECT * FROM title_akas
