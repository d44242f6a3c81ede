-- Per dump day and tconst: insert, update or unchanged against the state before that day.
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
), t AS (
  SELECT dump_day, cells[1] AS tconst,
    [nullif(cells[2], '\N'), nullif(cells[3], '\N'), nullif(cells[4], '\N'),
     cast(cast(nullif(cells[5], '\N') AS INTEGER) AS VARCHAR), cast(cast(nullif(cells[6], '\N') AS INTEGER) AS VARCHAR),
     cast(cast(nullif(cells[7], '\N') AS INTEGER) AS VARCHAR), cast(cast(nullif(cells[8], '\N') AS INTEGER) AS VARCHAR),
     nullif(cells[9], '\N')] AS vals,
    row_number() OVER (PARTITION BY cells[1], dump_day ORDER BY file_name DESC, line_no DESC) AS rn
  FROM v
), day_last AS (SELECT dump_day, tconst, vals FROM t WHERE rn = 1),
w AS (SELECT *, lag(vals) OVER (PARTITION BY tconst ORDER BY dump_day) AS prev FROM day_last),
b AS (
  SELECT tconst, [nullif(titleType, '\N'), nullif(primaryTitle, '\N'), nullif(originalTitle, '\N'),
                  cast(isAdult AS VARCHAR), cast(startYear AS VARCHAR), cast(endYear AS VARCHAR),
                  cast(runtimeMinutes AS VARCHAR), nullif(genres, '\N')] AS vals
  FROM title_basics
)
SELECT w.dump_day, w.tconst,
  CASE WHEN w.prev IS NULL AND b.tconst IS NULL THEN 'insert'
       WHEN coalesce(w.prev, b.vals) IS NOT DISTINCT FROM w.vals THEN 'unchanged'
       ELSE 'update' END AS change
FROM w LEFT JOIN b ON b.tconst = w.tconst
