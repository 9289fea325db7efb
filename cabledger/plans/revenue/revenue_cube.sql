-- The valid trips by every subset of month, time band, borough and payment type.
SELECT
    grouping(pickup_month, time_band, pickup_borough, payment_type)::INT AS summed_over,
    pickup_month, time_band, pickup_borough, payment_type,
    count(*) AS trips,
    sum(total_amount) AS total_revenue,
    avg(duration_minutes) AS avg_duration_minutes,
    count(DISTINCT pulocationid) AS unique_pickup_zones
FROM (
    SELECT *, date_trunc('month', pickup_date)::DATE AS pickup_month, coalesce(borough, 'Unknown') AS pickup_borough
    FROM $valid_trips LEFT JOIN $zone_labels ON pulocationid = locationid
)
GROUP BY CUBE (pickup_month, time_band, pickup_borough, payment_type)
HAVING count(*) > 0
