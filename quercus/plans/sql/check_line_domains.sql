-- Undeclared values per dataset and column; short lines once per dataset.
WITH l AS (
  SELECT DISTINCT dataset_id, file_name, line_no, line,
         CASE WHEN line = '' THEN 'empty'
              WHEN starts_with(line, 'Class values: ') THEN 'class'
              WHEN starts_with(line, 'Attributes values: ') OR starts_with(line, 'Name File: ') THEN 'skip'
              ELSE 'attr' END AS kind
  FROM schema_lines),
d AS (
  SELECT dataset_id, line_no, kind,
         CASE WHEN kind = 'attr' THEN split_part(line, ':', 1) END AS attr,
         string_split(CASE WHEN kind = 'class' THEN substr(line, 15) ELSE split_part(line, ':', 2) END, ',') AS vals
  FROM l WHERE kind IN ('class', 'attr')),
vals AS (
  SELECT dataset_id, line_no, replace(vals[i], ' ', '') AS value FROM d, range(1, len(vals) + 1) t(i)),
bad AS (
  SELECT dataset_id FROM d GROUP BY dataset_id
  HAVING sum(CASE WHEN kind = 'class' THEN 1 ELSE 0 END) <> 1
      OR sum(CASE WHEN kind = 'attr' THEN 1 ELSE 0 END) = 0
      OR max(CASE WHEN kind = 'attr' THEN line_no END) > min(CASE WHEN kind = 'class' THEN line_no END)
      OR count(attr) > count(DISTINCT attr)
  UNION SELECT dataset_id FROM vals GROUP BY dataset_id, line_no HAVING count(*) > count(DISTINCT value) OR bool_or(value = '')),
idx AS (
  SELECT d.*, CASE WHEN kind = 'attr'
                   THEN row_number() OVER (PARTITION BY dataset_id, kind ORDER BY line_no) - 1
                   ELSE sum(CASE WHEN kind = 'attr' THEN 1 ELSE 0 END) OVER (PARTITION BY dataset_id) END AS attr_idx
  FROM d WHERE dataset_id NOT IN (SELECT dataset_id FROM bad)),
domains AS (
SELECT CAST(dataset_id AS BIGINT) AS dataset_id, CAST(attr_idx AS INTEGER) AS attr_idx, attr,
       CAST(i - 1 AS INTEGER) AS ordinal, replace(vals[i], ' ', '') AS value, kind = 'class' AS is_label
FROM idx, range(1, len(vals) + 1) t(i)),
kk AS (SELECT dataset_id, max(attr_idx) AS k FROM domains GROUP BY dataset_id),
dl AS (SELECT DISTINCT dataset_id, file_name, line_no, line, loaded_at FROM data_lines),
firsts AS (SELECT file_name, min(loaded_at) AS first_at FROM data_lines GROUP BY file_name),
fl AS (SELECT d.* FROM dl d JOIN firsts f ON d.file_name = f.file_name AND d.loaded_at = f.first_at),
v AS (
  SELECT fl.*, kk.k,
         CASE WHEN line = '' THEN ['']
              WHEN regexp_matches(line, '^,+$') THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS fields
  FROM fl LEFT JOIN kk USING (dataset_id)),
cells AS (
  SELECT v.dataset_id, v.file_name, v.line_no, i - 1 AS idx, v.fields[i] AS value
  FROM v, range(1, CAST(v.k AS BIGINT) + 2) t(i) WHERE v.k IS NOT NULL AND len(v.fields) >= v.k + 1),
undeclared AS (
  SELECT c.* FROM cells c
  WHERE NOT EXISTS (SELECT 1 FROM domains d WHERE d.dataset_id = c.dataset_id AND d.attr_idx = c.idx AND d.value = c.value)),
firstbad AS (SELECT dataset_id, file_name, line_no, min(idx) AS idx FROM undeclared GROUP BY ALL),
verdict AS (
  SELECT v.dataset_id, v.file_name, v.line_no, v.fields, v.k,
         CASE WHEN v.k IS NULL THEN 'bad_header' WHEN v.line = '' THEN 'empty'
              WHEN len(v.fields) < v.k + 1 THEN 'short' WHEN fb.idx IS NOT NULL THEN 'undeclared' END AS reason,
         fb.idx AS field_idx
  FROM v LEFT JOIN firstbad fb USING (dataset_id, file_name, line_no))
SELECT CAST(dataset_id AS BIGINT) AS dataset_id, CAST(idx AS INTEGER) AS attr_idx, value, count(*) AS n
FROM undeclared GROUP BY ALL
UNION ALL
SELECT CAST(dataset_id AS BIGINT), CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR), count(*)
FROM v WHERE k IS NOT NULL AND len(fields) < k + 1 GROUP BY dataset_id
