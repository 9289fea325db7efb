-- Each zone's daily revenue in 2024, set against its own earlier days.
WITH days AS (
    SELECT pulocationid, pickup_date, count(*) AS trips, sum(total_amount) AS revenue
    FROM $valid_trips
    WHERE year(pickup_date) = 2024 AND pulocationid IS NOT NULL
    GROUP BY ALL
)
SELECT
    today.*,
    sum(earlier.revenue) FILTER (today.pickup_date - earlier.pickup_date < 7) / 7 AS revenue_7d_mean,
    sum(earlier.revenue) AS revenue_to_date,
    today.revenue / sum(earlier.revenue) FILTER (today.pickup_date - earlier.pickup_date = 7) AS week_ratio
FROM days today
JOIN days earlier ON earlier.pulocationid = today.pulocationid AND earlier.pickup_date <= today.pickup_date
GROUP BY today.pulocationid, today.pickup_date, today.trips, today.revenue
