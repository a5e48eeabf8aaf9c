-- Actual label against the stored tree's prediction over the training view.
WITH RECURSIVE hdr AS (
  SELECT line_no, line FROM (SELECT DISTINCT dataset_id, file_name, line_no, line FROM schema_lines) WHERE dataset_id = 100),
attrs AS (
  SELECT CAST(row_number() OVER (ORDER BY line_no) - 1 AS INTEGER) AS attr_idx, split_part(line, ':', 1) AS attr,
         string_split(split_part(line, ':', 2), ',') AS vals
  FROM hdr WHERE line <> '' AND NOT starts_with(line, 'Class values: ')
       AND NOT starts_with(line, 'Attributes values: ') AND NOT starts_with(line, 'Name File: ')),
dom AS (
  SELECT attr_idx, attr, CAST(i - 1 AS INTEGER) AS ordinal, replace(vals[i], ' ', '') AS value
  FROM attrs, range(1, len(vals) + 1) t(i)),
cls AS (
  SELECT replace(v, ' ', '') AS value FROM hdr, unnest(string_split(substr(line, 15), ',')) u(v)
  WHERE starts_with(line, 'Class values: ')),
p AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, CASE WHEN weight_g IS NULL OR weight_g < 0 THEN NULL WHEN weight_g < 1000 THEN 'light'
                   WHEN weight_g < 5000 THEN 'medium' WHEN weight_g < 20000 THEN 'heavy' ELSE 'bulky' END AS weight_band,
           row_number() OVER (PARTITION BY parcel_id) AS rn
    FROM parcels) WHERE rn = 1),
cells AS (
  SELECT parcel_id, attr, value
  FROM (SELECT parcel_id, carrier, service, origin_zone, dest_zone, weight_band, packaging, insured, weekday FROM p)
  UNPIVOT INCLUDE NULLS (value FOR attr IN (carrier, service, origin_zone, dest_zone, weight_band, packaging, insured, weekday))),
bad_cells AS (
  SELECT c.* FROM cells c WHERE c.value IS NULL OR NOT EXISTS (SELECT 1 FROM dom d WHERE d.attr = c.attr AND d.value = c.value)),
clean AS (SELECT * FROM p WHERE parcel_id NOT IN (SELECT parcel_id FROM bad_cells)),
cur AS (
  SELECT parcel_id, outcome, recorded_at, source FROM (
    SELECT *, row_number() OVER (PARTITION BY parcel_id
                                 ORDER BY recorded_at DESC, outcome DESC NULLS LAST, source DESC NULLS LAST) AS rn
    FROM parcel_events) WHERE rn = 1),
view AS (
  SELECT c.*, cur.outcome AS label FROM clean c JOIN cur USING (parcel_id) WHERE cur.outcome IN (SELECT value FROM cls)),
vcells AS (
  SELECT v.parcel_id, v.label, c.attr, c.value, d.attr_idx FROM view v JOIN cells c USING (parcel_id)
  JOIN (SELECT DISTINCT attr_idx, attr FROM dom) d USING (attr)),
counts AS (SELECT attr_idx, attr, value, label, count(*) AS n FROM vcells GROUP BY ALL),
walk AS (
  SELECT parcel_id, CAST(0 AS BIGINT) AS node_id, 0 AS depth FROM p
  UNION ALL
  SELECT w.parcel_id, c.node_id, c.depth
  FROM walk w JOIN tree_nodes n ON n.node_id = w.node_id AND NOT n.is_leaf
  JOIN cells x ON x.parcel_id = w.parcel_id AND x.attr = n.split_attr
  JOIN tree_nodes c ON c.parent_id = n.node_id AND c.depth > 0 AND c.edge_value = x.value),
last AS (SELECT parcel_id, arg_max(node_id, depth) AS node_id, max(depth) AS depth FROM walk GROUP BY parcel_id),
routed AS (
  SELECT l.parcel_id, CASE WHEN t.is_leaf THEN l.node_id END AS node_id,
         CAST(CASE WHEN t.is_leaf THEN l.depth END AS INTEGER) AS depth,
         CASE WHEN t.is_leaf THEN t.label END AS predicted
  FROM last l JOIN tree_nodes t ON t.node_id = l.node_id)
SELECT v.label AS actual, r.predicted, count(*) AS n FROM view v JOIN routed r USING (parcel_id) GROUP BY ALL
