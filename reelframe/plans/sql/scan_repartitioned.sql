-- title_akas read from its dump with no null token: missing text cells stay \N.
SELECT titleId, ordering, coalesce(title, '\N') AS title, coalesce(region, '\N') AS region,
       coalesce(language, '\N') AS language, coalesce(types, '\N') AS types,
       coalesce(attributes, '\N') AS attributes, isOriginalTitle
FROM title_akas
