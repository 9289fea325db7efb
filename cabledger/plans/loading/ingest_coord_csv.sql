-- The typed records of the 2015 CSV files that have the right header.
SELECT
    bigints[1] AS vendorid, times[2] AS tpep_pickup_datetime, times[3] AS tpep_dropoff_datetime,
    ints[4] AS passenger_count, doubles[5] AS trip_distance, doubles[6] AS pickup_longitude,
    doubles[7] AS pickup_latitude, bigints[8] AS ratecodeid, texts[9] AS store_and_fwd_flag,
    doubles[10] AS dropoff_longitude, doubles[11] AS dropoff_latitude, ints[12] AS payment_type,
    doubles[13] AS fare_amount, doubles[14] AS extra, doubles[15] AS mta_tax, doubles[16] AS tip_amount,
    doubles[17] AS tolls_amount, doubles[18] AS improvement_surcharge, doubles[19] AS total_amount
FROM $csv_fields
WHERE layout = 'coord' AND header_ok AND is_data
