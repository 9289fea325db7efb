-- The 2024 trips after the newest late version of each has replaced its stored rows.
WITH versions AS (SELECT *, NULL::TIMESTAMP AS received_at FROM zone_trips UNION ALL SELECT * FROM late_zone_trips)
SELECT *
FROM versions
WINDOW trip AS (
    PARTITION BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
        coalesce(total_amount < 0, false)
)
QUALIFY count(received_at) OVER trip = 0 OR 1 = row_number() OVER (
    trip ORDER BY received_at DESC NULLS LAST, passenger_count DESC NULLS LAST, trip_distance DESC NULLS LAST,
        ratecodeid DESC NULLS LAST, store_and_fwd_flag DESC NULLS LAST, payment_type DESC NULLS LAST,
        fare_amount DESC NULLS LAST, extra DESC NULLS LAST, mta_tax DESC NULLS LAST, tip_amount DESC NULLS LAST,
        tolls_amount DESC NULLS LAST, improvement_surcharge DESC NULLS LAST, total_amount DESC NULLS LAST
)
