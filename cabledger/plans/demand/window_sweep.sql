-- The rows that each of the 312 distinct windows selects.
SELECT
    n::INT AS window_number,
    (n % 24)::INT AS start_hour,
    (n % 26 + 1)::INT AS start_day,
    (
        SELECT count(*) FROM coord_trips
        WHERE year(tpep_pickup_datetime) = 2015 AND (hour(tpep_pickup_datetime) + 24 - n % 24) % 24 < 4
    ) AS rows_2015,
    (
        SELECT count(*) FROM zone_trips
        WHERE year(tpep_pickup_datetime) = 2024 AND (hour(tpep_pickup_datetime) + 24 - n % 24) % 24 < 4
            AND day(tpep_pickup_datetime) - n % 26 BETWEEN 1 AND 3
    ) AS rows_2024
FROM range(312) numbers(n)
