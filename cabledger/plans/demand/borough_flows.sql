-- Valid trips between boroughs per band of the day, net of the way back.
WITH flows AS (
    SELECT
        time_band,
        coalesce(origin.borough, 'Unknown') AS pickup_borough,
        coalesce(destination.borough, 'Unknown') AS dropoff_borough,
        count(*) AS trips,
        sum(total_amount) AS total_revenue
    FROM $valid_trips
    LEFT JOIN $zone_labels origin ON origin.locationid = pulocationid
    LEFT JOIN $zone_labels destination ON destination.locationid = dolocationid
    GROUP BY ALL
)
SELECT flows.*, flows.trips - coalesce(back.trips, 0) AS net_trips
FROM flows
LEFT JOIN flows back ON back.time_band = flows.time_band
    AND back.pickup_borough = flows.dropoff_borough AND back.dropoff_borough = flows.pickup_borough
