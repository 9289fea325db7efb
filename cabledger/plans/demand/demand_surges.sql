-- The days of 2024 with far more valid trips than the same weekday has in the weeks around them.
WITH hours AS (
    SELECT pickup_date, weekday, pickup_hour, count(*) AS hour_trips
    FROM $valid_trips
    WHERE year(pickup_date) = 2024
    GROUP BY ALL
), days AS (
    SELECT
        pickup_date,
        weekday,
        sum(hour_trips)::BIGINT AS trips,
        first(pickup_hour ORDER BY hour_trips DESC, pickup_hour) AS peak_hour
    FROM hours
    GROUP BY ALL
), compared AS (
    SELECT *, (
        SELECT median(other.trips)
        FROM days AS other
        WHERE other.weekday = days.weekday AND abs(other.pickup_date - days.pickup_date) <= 28
    ) AS usual_trips
    FROM days
)
SELECT pickup_date, weekday, trips, usual_trips, trips / usual_trips AS surge_ratio, peak_hour
FROM compared
WHERE trips >= 1.5 * usual_trips AND trips - usual_trips > 4 * sqrt(usual_trips)
