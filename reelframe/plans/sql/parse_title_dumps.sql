-- Dump data lines parsed into typed title rows.
WITH l AS (
  SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS text FROM dump_lines WHERE line_no <> 1
), c AS (
  SELECT file_name, line_no, string_split(text, chr(9)) AS cells,
         cast(regexp_extract(file_name, 'title\.basics\.([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS dump_day
  FROM l WHERE length(text) > 0
)
SELECT file_name, line_no, dump_day,
  nullif(cells[1], '\N') AS tconst, nullif(cells[2], '\N') AS titleType,
  nullif(cells[3], '\N') AS primaryTitle, nullif(cells[4], '\N') AS originalTitle,
  CASE WHEN regexp_full_match(cells[5], '[-+]?[0-9]+') AND try_cast(cells[5] AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN cast(cells[5] AS INTEGER) END AS isAdult,
  CASE WHEN regexp_full_match(cells[6], '[-+]?[0-9]+') AND try_cast(cells[6] AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN cast(cells[6] AS INTEGER) END AS startYear,
  CASE WHEN regexp_full_match(cells[7], '[-+]?[0-9]+') AND try_cast(cells[7] AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN cast(cells[7] AS INTEGER) END AS endYear,
  CASE WHEN regexp_full_match(cells[8], '[-+]?[0-9]+') AND try_cast(cells[8] AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN cast(cells[8] AS INTEGER) END AS runtimeMinutes,
  nullif(cells[9], '\N') AS genres
FROM c
