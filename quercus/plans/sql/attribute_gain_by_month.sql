-- Root conditional entropy and gain of every attribute within each shipping month.
WITH hdr AS (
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
  SELECT c.*, cur.outcome AS label, CAST(date_trunc('month', timezone('UTC', c.shipped_at)) AS DATE) AS month FROM clean c JOIN cur USING (parcel_id) WHERE cur.outcome IN (SELECT value FROM cls)),
vcells AS (
  SELECT v.parcel_id, v.label, v.month, c.attr, c.value, d.attr_idx FROM view v JOIN cells c USING (parcel_id)
  JOIN (SELECT DISTINCT attr_idx, attr FROM dom) d USING (attr)),
counts AS (SELECT month, attr_idx, attr, value, label, count(*) AS n FROM vcells GROUP BY ALL),
pv AS (SELECT month, attr, value, sum(n) AS n_v, sum(n * log2(n)) AS s_v FROM counts GROUP BY ALL),
pa AS (SELECT month, attr, sum(n_v) AS n, sum(n_v * log2(n_v) - s_v) AS score FROM pv GROUP BY ALL),
ct AS (SELECT month, label, count(*) AS n_c FROM view GROUP BY ALL),
h AS (SELECT month, log2(sum(n_c)) - sum(n_c * log2(n_c)) / sum(n_c) AS h FROM ct GROUP BY month)
SELECT month, attr, CAST(n AS BIGINT) AS n, score / n AS cond_entropy, h.h - score / n AS gain
FROM pa JOIN h USING (month)
