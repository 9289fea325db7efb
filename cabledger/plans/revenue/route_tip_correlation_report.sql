-- The top routes, the mean tips, and the correlations with nulls read as 0.
WITH trips AS $unified_trips,
pairs AS (
    SELECT
        data_year,
        unnest(['corr_distance_fare', 'corr_distance_tip', 'corr_fare_tip']) AS metric,
        unnest([distance, distance, fare]) AS x,
        unnest([fare, tip, tip]) AS y
    FROM (
        SELECT data_year, coalesce(trip_distance, 0) AS distance, coalesce(fare_amount, 0) AS fare,
            coalesce(tip_amount, 0) AS tip
        FROM trips
        UNION ALL BY NAME
        SELECT unnest([2015, 2024]) AS data_year
    )
)
(
    SELECT 2024 AS data_year, 'top_route' AS metric, pulocationid, dolocationid, NULL::BIGINT AS vendorid,
        count(*)::DOUBLE AS metric_value
    FROM zone_trips
    GROUP BY pulocationid, dolocationid
    ORDER BY metric_value DESC, pulocationid NULLS LAST, dolocationid NULLS LAST
    LIMIT 3
)
UNION ALL
SELECT data_year, 'avg_tip', NULL, NULL, vendorid, avg(tip_amount) FROM trips GROUP BY data_year, vendorid
UNION ALL
SELECT data_year, metric, NULL, NULL, NULL, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END
FROM pairs
GROUP BY data_year, metric
