-- Parcels with two or more distinct non-NULL outcomes, how they resolve, and same-instant ties.
WITH cur AS (
  SELECT parcel_id, outcome AS current, recorded_at AS t FROM (
    SELECT *, row_number() OVER (PARTITION BY parcel_id
                                 ORDER BY recorded_at DESC, outcome DESC NULLS LAST, source DESC NULLS LAST) AS rn
    FROM parcel_events) WHERE rn = 1),
agg AS (
  SELECT parcel_id, count(*) AS n_records, count(DISTINCT outcome) AS n_outcomes
  FROM parcel_events GROUP BY parcel_id),
inst AS (
  SELECT e.parcel_id,
         count(DISTINCT e.outcome) + max(CASE WHEN e.outcome IS NULL THEN 1 ELSE 0 END) AS k
  FROM parcel_events e JOIN cur c ON e.parcel_id = c.parcel_id AND e.recorded_at = c.t
  GROUP BY e.parcel_id)
SELECT a.parcel_id, a.n_records, a.n_outcomes, c.current, i.k >= 2 AS same_instant
FROM agg a JOIN cur c USING (parcel_id) JOIN inst i USING (parcel_id)
WHERE a.n_outcomes >= 2
