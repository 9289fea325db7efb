-- Paid 2015 trips per rate code from Parquet and CSV, and per name of the zone with that id.
SELECT arm, ratecodeid, zone_name, count(*) AS trips
FROM (
    SELECT 'parquet' AS arm, * FROM coord_trips
    UNION ALL BY NAME
    SELECT 'csv' AS arm, * FROM $ingest_coord_csv
    UNION ALL BY NAME
    SELECT 'join' AS arm, * EXCLUDE (ratecodeid) FROM coord_trips JOIN $zone_labels ON locationid = ratecodeid
)
WHERE trip_distance > 0 AND fare_amount > 0
GROUP BY ALL
