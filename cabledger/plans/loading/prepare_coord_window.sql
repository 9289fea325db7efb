-- The 2015 CSV records in the hours of window 245.
SELECT *, hour(tpep_pickup_datetime)::INT AS pickup_hour
FROM $ingest_coord_csv
WHERE year(tpep_pickup_datetime) = 2015 AND pickup_hour BETWEEN 5 AND 8
