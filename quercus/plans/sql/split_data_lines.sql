-- Comma-split fields of every raw line, trailing empty fields dropped.
WITH s AS (
  SELECT dataset_id, file_name, line_no, loaded_at,
         CASE WHEN line = '' THEN ['']
              WHEN regexp_matches(line, '^,+$') THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS fields
  FROM data_lines)
SELECT dataset_id, file_name, line_no, loaded_at, fields, CAST(len(fields) AS INTEGER) AS n_fields FROM s
