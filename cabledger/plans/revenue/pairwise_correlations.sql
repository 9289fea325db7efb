-- Correlations over the rows that have both values; the empty row per year keeps empty tables listed.
SELECT
    data_year, column_x, column_y,
    count(x + y) AS pair_count,
    CASE WHEN count(DISTINCT x) FILTER (y IS NOT NULL) > 1 AND count(DISTINCT y) FILTER (x IS NOT NULL) > 1
        THEN corr(x, y)
    END AS correlation
FROM (
    SELECT
        data_year,
        unnest(['trip_distance', 'trip_distance', 'fare_amount']) AS column_x,
        unnest(['fare_amount', 'tip_amount', 'tip_amount']) AS column_y,
        unnest([trip_distance, trip_distance, fare_amount]) AS x,
        unnest([fare_amount, tip_amount, tip_amount]) AS y
    FROM (SELECT * FROM $unified_trips UNION ALL BY NAME SELECT unnest([2015, 2024]) AS data_year)
)
GROUP BY data_year, column_x, column_y
