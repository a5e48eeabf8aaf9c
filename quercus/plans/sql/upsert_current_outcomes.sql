-- Latest outcome record per parcel: greatest recorded_at, then outcome (NULL lowest), then source.
SELECT parcel_id, outcome, recorded_at, source FROM (
  SELECT *, row_number() OVER (PARTITION BY parcel_id
                               ORDER BY recorded_at DESC, outcome DESC NULLS LAST, source DESC NULLS LAST) AS rn
  FROM parcel_events) WHERE rn = 1
