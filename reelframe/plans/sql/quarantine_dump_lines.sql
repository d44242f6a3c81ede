-- Dump data lines failing validation, with the first failed check.
WITH l AS (
  SELECT record_id, file_name, line_no, regexp_replace(line, '\r$', '') AS text FROM dump_lines WHERE line_no <> 1
), c AS (SELECT *, string_split(text, chr(9)) AS cells FROM l),
r AS (
  SELECT record_id, file_name, line_no,
    CASE WHEN regexp_full_match(text, '\s*') THEN 'empty'
         WHEN len(cells) <> 9 THEN 'cell_count'
         WHEN NOT regexp_full_match(cells[1], 'tt[0-9]{7,}') THEN 'bad_tconst'
         WHEN list_bool_or([c <> '\N' AND NOT coalesce(regexp_full_match(c, '[-+]?[0-9]+') AND try_cast(c AS HUGEINT) BETWEEN -2147483648 AND 2147483647, false)
                            for c in [cells[5], cells[6], cells[7], cells[8]]]) THEN 'bad_integer'
    END AS reason
  FROM c
)
SELECT * FROM r WHERE reason IS NOT NULL
