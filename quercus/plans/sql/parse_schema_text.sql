-- Declared domains of every clean header: attributes in line order, then the class.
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
  FROM d WHERE dataset_id NOT IN (SELECT dataset_id FROM bad))
SELECT CAST(dataset_id AS BIGINT) AS dataset_id, CAST(attr_idx AS INTEGER) AS attr_idx, attr,
       CAST(i - 1 AS INTEGER) AS ordinal, replace(vals[i], ' ', '') AS value, kind = 'class' AS is_label
FROM idx, range(1, len(vals) + 1) t(i)
