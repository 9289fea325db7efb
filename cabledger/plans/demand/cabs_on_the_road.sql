-- The peak and mean number of trips under way in each hour of 2024.
WITH rides AS (
    SELECT date_trunc('second', tpep_pickup_datetime) AS began, date_trunc('second', tpep_dropoff_datetime) AS ended
    FROM $valid_trips
), changes AS (
    SELECT moment, sum(change) AS change
    FROM (
        SELECT began AS moment, 1 AS change FROM rides
        UNION ALL SELECT ended, -1 FROM rides
        UNION ALL SELECT range, 0 FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2025-01-02', INTERVAL 1 HOUR)
    )
    GROUP BY moment
), levels AS (
    SELECT
        moment,
        sum(change) OVER (ORDER BY moment) AS cabs,
        date_diff('second', moment, lead(moment) OVER (ORDER BY moment)) AS seconds
    FROM changes
)
SELECT date_trunc('hour', moment) AS hour_start, max(cabs)::BIGINT AS peak_cabs, sum(cabs * seconds) / 3600 AS mean_cabs
FROM levels
WHERE year(moment) = 2024
GROUP BY hour_start
