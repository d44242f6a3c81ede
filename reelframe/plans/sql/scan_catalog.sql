-- title_akas as loaded from its gzip TSV dump.
SELECT titleId, ordering, nullif(title, '\N') AS title, nullif(region, '\N') AS region,
       nullif(language, '\N') AS language, nullif(types, '\N') AS types,
       nullif(attributes, '\N') AS attributes, isOriginalTitle
FROM title_akas
