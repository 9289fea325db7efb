-- Each year's five most extreme distances, durations and negative totals.
SELECT
    data_year,
    kind,
    row_number() OVER (
        PARTITION BY data_year, kind
        ORDER BY extent DESC, trip_distance DESC NULLS LAST, duration_minutes DESC NULLS LAST,
            total_amount DESC NULLS LAST
    )::INT AS place,
    trip_distance,
    duration_minutes,
    total_amount
FROM (
    SELECT
        *,
        unnest(['distance', 'duration', 'negative_total']) AS kind,
        unnest([trip_distance, duration_minutes, CASE WHEN total_amount < 0 THEN -total_amount END]) AS extent
    FROM $derived_trips
)
WHERE extent IS NOT NULL
QUALIFY place <= 5
