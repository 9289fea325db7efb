-- The trips of each year by the first rule that they fail.
SELECT
    data_year,
    CASE
        WHEN tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL THEN 'null_time'
        WHEN seconds <= 0 THEN 'bad_duration'
        WHEN coalesce(trip_distance, 0) <= 0 THEN 'bad_distance'
        WHEN data_year = 2024 AND coalesce(total_amount, 0) <= 0 THEN 'bad_total'
        WHEN data_year = 2015 AND in_city IS NOT TRUE THEN 'outside_box'
        WHEN haversine_km <= 0.2 THEN 'too_short'
        ELSE 'valid'
    END AS outcome,
    count(*) AS row_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY data_year) AS share_pct
FROM (SELECT * FROM $located_trips UNION ALL BY NAME SELECT * FROM $derived_trips WHERE data_year = 2024)
GROUP BY data_year, outcome
