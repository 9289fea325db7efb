-- The 2024 CSV records in the days and hours of window 245.
SELECT *, hour(tpep_pickup_datetime)::INT AS pickup_hour, day(tpep_pickup_datetime)::INT AS pickup_day
FROM $ingest_zone_csv
WHERE year(tpep_pickup_datetime) = 2024 AND pickup_hour BETWEEN 5 AND 8 AND pickup_day BETWEEN 12 AND 14
