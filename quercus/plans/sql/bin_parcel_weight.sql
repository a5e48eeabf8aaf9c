-- Weight band of every distinct parcel.
SELECT DISTINCT parcel_id, weight_g,
       CASE WHEN weight_g IS NULL OR weight_g < 0 THEN NULL
            WHEN weight_g < 1000 THEN 'light'
            WHEN weight_g < 5000 THEN 'medium'
            WHEN weight_g < 20000 THEN 'heavy'
            ELSE 'bulky' END AS weight_band
FROM parcels
