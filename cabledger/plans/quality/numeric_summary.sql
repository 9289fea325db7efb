-- Count, mean, spread and range of each measure; the empty row per year keeps empty tables listed.
SELECT
    data_year, measure, count(value) AS value_count, avg(value) AS mean_value,
    stddev_samp(value) AS stddev_value, min(value) AS min_value, max(value) AS max_value
FROM (
    SELECT
        data_year, passenger_count::DOUBLE AS passenger_count, trip_distance, fare_amount, extra, mta_tax,
        tip_amount, tolls_amount, improvement_surcharge, total_amount, duration_minutes
    FROM $derived_trips
    UNION ALL BY NAME
    SELECT unnest([2015, 2024]) AS data_year
) UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (data_year))))
GROUP BY ALL
