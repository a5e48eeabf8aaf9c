-- Every stored leaf as the conjunction of its tests from the root.
WITH RECURSIVE up AS (
  SELECT node_id AS leaf, node_id, parent_id, depth, edge_attr || ' = ' || edge_value AS test FROM tree_nodes WHERE is_leaf
  UNION ALL
  SELECT u.leaf, t.node_id, t.parent_id, t.depth, t.edge_attr || ' = ' || t.edge_value
  FROM up u JOIN tree_nodes t ON t.node_id = u.parent_id)
SELECT l.node_id, coalesce(string_agg(u.test, ' AND ' ORDER BY u.depth) FILTER (WHERE u.depth > 0), '') AS rule, l.label, l.depth
FROM tree_nodes l JOIN up u ON u.leaf = l.node_id WHERE l.is_leaf GROUP BY l.node_id, l.label, l.depth
