-- The document attribute that best predicts quality on its own.
WITH t AS (
  SELECT CAST(lang AS VARCHAR) AS lang, CAST(source AS VARCHAR) AS source,
         CASE WHEN n_chars < 500 THEN 'short' WHEN n_chars < 2000 THEN 'medium' ELSE 'long' END AS length_band,
         CAST(toxic AS VARCHAR) AS toxic, CAST(quality AS VARCHAR) AS y
  FROM documents JOIN labels USING (doc_id)),
u AS (
  SELECT attr, val, y FROM t UNPIVOT INCLUDE NULLS (val FOR attr IN (lang, source, length_band, toxic))),
pos AS (SELECT * FROM (VALUES (0, 'lang'), (1, 'source'), (2, 'length_band'), (3, 'toxic')) p(attr_idx, attr)),
c AS (SELECT attr, val, y, count(*) AS n FROM u GROUP BY ALL),
w AS (SELECT *, sum(n) OVER (PARTITION BY attr, val) AS n_v FROM c),
ce AS (SELECT attr, sum(n * log2(n_v / n)) / sum(n) AS cond_entropy FROM w GROUP BY attr),
ct AS (SELECT y, count(*) AS n FROM t GROUP BY y),
h AS (SELECT log2(sum(n)) - sum(n * log2(n)) / sum(n) AS h FROM ct),
ranked AS (
  SELECT ce.attr, ce.cond_entropy, (SELECT h FROM h) - ce.cond_entropy AS gain,
         CAST(row_number() OVER (ORDER BY round(ce.cond_entropy, 9), pos.attr_idx) AS INTEGER) AS rank
  FROM ce JOIN pos USING (attr))
SELECT attr, cond_entropy, gain, rank FROM ranked WHERE rank = 1
