-- Title catalog after applying valid dump lines, last line winning.
WITH l AS (
  SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS text FROM dump_lines WHERE line_no <> 1
), c AS (
  SELECT file_name, line_no, text, string_split(text, chr(9)) AS cells,
         cast(regexp_extract(file_name, 'title\.basics\.([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS dump_day
  FROM l
), v AS (
  SELECT * FROM c
  WHERE NOT regexp_full_match(text, '\s*') AND len(cells) = 9 AND regexp_full_match(cells[1], 'tt[0-9]{7,}')
    AND NOT list_bool_or([x <> '\N' AND NOT coalesce(regexp_full_match(x, '[-+]?[0-9]+') AND try_cast(x AS HUGEINT) BETWEEN -2147483648 AND 2147483647, false)
                          for x in [cells[5], cells[6], cells[7], cells[8]]])
), last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cells[1] ORDER BY dump_day DESC, file_name DESC, line_no DESC) AS rn FROM v
  ) WHERE rn = 1
), d AS (
  SELECT cells[1] AS tconst, nullif(cells[2], '\N') AS titleType, nullif(cells[3], '\N') AS primaryTitle,
    nullif(cells[4], '\N') AS originalTitle,
    cast(nullif(cells[5], '\N') AS INTEGER) AS isAdult, cast(nullif(cells[6], '\N') AS INTEGER) AS startYear,
    cast(nullif(cells[7], '\N') AS INTEGER) AS endYear, cast(nullif(cells[8], '\N') AS INTEGER) AS runtimeMinutes,
    nullif(cells[9], '\N') AS genres, dump_day AS last_dump_day
  FROM last
)
SELECT * FROM d
UNION ALL
SELECT tconst, nullif(titleType, '\N'), nullif(primaryTitle, '\N'), nullif(originalTitle, '\N'), isAdult,
       startYear, endYear, runtimeMinutes, nullif(genres, '\N'), NULL::DATE
FROM title_basics b WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.tconst = b.tconst)
