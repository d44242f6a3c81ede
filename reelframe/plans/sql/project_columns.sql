-- Alias rows reduced to two columns.
SELECT titleId, nullif(title, '\N') AS title FROM title_akas
