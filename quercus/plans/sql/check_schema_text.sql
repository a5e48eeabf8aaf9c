-- Header problems per dataset.
WITH l AS (
  SELECT DISTINCT dataset_id, file_name, line_no, line,
         CASE WHEN line = '' THEN 'empty'
              WHEN starts_with(line, 'Class values: ') THEN 'class'
              WHEN starts_with(line, 'Attributes values: ') OR starts_with(line, 'Name File: ') THEN 'skip'
              ELSE 'attr' END AS kind
  FROM schema_lines),
v AS (
  SELECT dataset_id, line_no,
         CASE WHEN kind = 'class' THEN substr(line, 15) ELSE split_part(line, ':', 2) END AS raw
  FROM l WHERE kind IN ('class', 'attr')),
vals AS (
  SELECT dataset_id, line_no, replace(unnest(string_split(raw, ',')), ' ', '') AS value FROM v),
per_line AS (
  SELECT dataset_id, line_no, count(*) AS n, count(DISTINCT value) AS nd,
         sum(CASE WHEN value = '' THEN 1 ELSE 0 END) AS n_empty
  FROM vals GROUP BY ALL),
ds AS (
  SELECT dataset_id,
         sum(CASE WHEN kind = 'class' THEN 1 ELSE 0 END) AS n_class,
         sum(CASE WHEN kind = 'attr' THEN 1 ELSE 0 END) AS n_attr,
         min(CASE WHEN kind = 'class' THEN line_no END) AS first_class,
         max(CASE WHEN kind = 'attr' THEN line_no END) AS last_attr,
         count(CASE WHEN kind = 'attr' THEN split_part(line, ':', 1) END) AS n_names,
         count(DISTINCT CASE WHEN kind = 'attr' THEN split_part(line, ':', 1) END) AS nd_names
  FROM l GROUP BY dataset_id),
f AS (
  SELECT ds.*, coalesce(bool_or(p.n > p.nd), false) AS dup_value, coalesce(bool_or(p.n_empty > 0), false) AS empty_value
  FROM ds LEFT JOIN per_line p USING (dataset_id) GROUP BY ALL)
SELECT CAST(dataset_id AS BIGINT) AS dataset_id, 'no_class' AS issue FROM f WHERE n_class = 0
UNION ALL SELECT dataset_id, 'class_not_last' FROM f WHERE n_class > 0 AND last_attr > first_class
UNION ALL SELECT dataset_id, 'many_class' FROM f WHERE n_class > 1
UNION ALL SELECT dataset_id, 'no_attributes' FROM f WHERE n_attr = 0
UNION ALL SELECT dataset_id, 'duplicate_name' FROM f WHERE n_names > nd_names
UNION ALL SELECT dataset_id, 'duplicate_value' FROM f WHERE dup_value
UNION ALL SELECT dataset_id, 'empty_value' FROM f WHERE empty_value
