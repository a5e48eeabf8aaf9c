-- Parcels delivered more than once.
SELECT parcel_id, count(*) AS copies, min(loaded_at) AS first_loaded_at
FROM parcels GROUP BY parcel_id HAVING count(*) > 1
