-- The typed records of the 2024 CSV files that have the right header.
SELECT
    bigints[1] AS vendorid, times[2] AS tpep_pickup_datetime, times[3] AS tpep_dropoff_datetime,
    ints[4] AS passenger_count, doubles[5] AS trip_distance, bigints[6] AS ratecodeid,
    texts[7] AS store_and_fwd_flag, bigints[8] AS pulocationid, bigints[9] AS dolocationid,
    ints[10] AS payment_type, doubles[11] AS fare_amount, doubles[12] AS extra, doubles[13] AS mta_tax,
    doubles[14] AS tip_amount, doubles[15] AS tolls_amount, doubles[16] AS improvement_surcharge,
    doubles[17] AS total_amount
FROM $csv_fields
WHERE layout = 'zone' AND header_ok AND is_data
