-- Sorted distinct non-NULL raw values of each attribute over all parcel rows.
WITH r AS (
  SELECT *, CASE WHEN weight_g IS NULL OR weight_g < 0 THEN NULL WHEN weight_g < 1000 THEN 'light'
                 WHEN weight_g < 5000 THEN 'medium' WHEN weight_g < 20000 THEN 'heavy' ELSE 'bulky' END AS weight_band
  FROM parcels),
cells AS (
  UNPIVOT (SELECT carrier, service, origin_zone, dest_zone, weight_band, packaging, insured, weekday FROM r) ON carrier, service, origin_zone, dest_zone, weight_band, packaging, insured, weekday INTO NAME attr VALUE value),
pos AS (SELECT * FROM (VALUES (0, 'carrier'), (1, 'service'), (2, 'origin_zone'), (3, 'dest_zone'), (4, 'weight_band'), (5, 'packaging'), (6, 'insured'), (7, 'weekday')) t(attr_idx, attr)),
d AS (SELECT DISTINCT attr, value FROM cells WHERE value IS NOT NULL)
SELECT CAST(pos.attr_idx AS INTEGER) AS attr_idx, d.attr,
       CAST(row_number() OVER (PARTITION BY d.attr ORDER BY d.value) - 1 AS INTEGER) AS ordinal, d.value
FROM d JOIN pos USING (attr)
