-- Each zone's speeds before and after five passes that drop three-sigma outliers.
WITH RECURSIVE remaining AS (
    SELECT 0 AS passes, pulocationid, speed_kmh FROM $valid_trips
    UNION ALL
    SELECT passes + 1, pulocationid, speed_kmh
    FROM remaining
    WHERE passes < 5
    WINDOW same_zone AS (PARTITION BY pulocationid)
    QUALIFY abs(speed_kmh - avg(speed_kmh) OVER same_zone)
        <= 3 * stddev_pop(speed_kmh) OVER same_zone + 1e-12 * speed_kmh
)
SELECT
    pulocationid,
    count(*) FILTER (passes = 0) AS trips,
    count(*) FILTER (passes = 5) AS kept_trips,
    avg(speed_kmh) FILTER (passes = 0) AS raw_mean_kmh,
    avg(speed_kmh) FILTER (passes = 5) AS clipped_mean_kmh,
    max(speed_kmh) FILTER (passes = 5) AS max_kept_kmh
FROM remaining
GROUP BY ALL
