-- Dump data lines as untyped cells named by the header.
WITH l AS (
  SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS text FROM dump_lines WHERE line_no <> 1
), c AS (SELECT file_name, line_no, string_split(text, chr(9)) AS cells FROM l WHERE length(text) > 0)
SELECT file_name, line_no, cells[1] AS tconst, cells[2] AS titleType, cells[3] AS primaryTitle,
       cells[4] AS originalTitle, cells[5] AS isAdult, cells[6] AS startYear, cells[7] AS endYear,
       cells[8] AS runtimeMinutes, cells[9] AS genres
FROM c
