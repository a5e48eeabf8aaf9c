-- Stored tree's leaf and label for every score request.
WITH RECURSIVE cells AS (
  SELECT request_id AS parcel_id, attr, value
  FROM (SELECT request_id, carrier, service, origin_zone, dest_zone, weight_band, packaging, insured, weekday FROM score_requests)
  UNPIVOT INCLUDE NULLS (value FOR attr IN (carrier, service, origin_zone, dest_zone, weight_band, packaging, insured, weekday))),
walk AS (
  SELECT parcel_id, CAST(0 AS BIGINT) AS node_id, 0 AS depth FROM (SELECT request_id AS parcel_id FROM score_requests)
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
SELECT parcel_id AS request_id, node_id, predicted AS label FROM routed
