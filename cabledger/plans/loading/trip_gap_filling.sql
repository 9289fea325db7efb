-- Every trip, with its gaps filled by the median or the most frequent value of its route.
WITH medians AS (
    SELECT
        pulocationid, dolocationid,
        quantile_disc(trip_distance, 0.5) FILTER (trip_distance > 0) AS usual_distance,
        quantile_disc(passenger_count, 0.5) AS usual_passengers
    FROM zone_trips
    GROUP BY ALL
), modes AS (
    SELECT pulocationid, dolocationid, ratecodeid AS usual_code
    FROM zone_trips
    WHERE ratecodeid IS NOT NULL
    GROUP BY pulocationid, dolocationid, ratecodeid
    QUALIFY row_number() OVER (PARTITION BY pulocationid, dolocationid ORDER BY count(*) DESC, ratecodeid) = 1
)
SELECT
    trips.* REPLACE (
        coalesce(passenger_count, usual_passengers) AS passenger_count,
        if(trip_distance > 0, trip_distance, coalesce(usual_distance, trip_distance)) AS trip_distance,
        coalesce(ratecodeid, usual_code) AS ratecodeid
    ),
    coalesce(trips.trip_distance, 0) <= 0 AND usual_distance IS NOT NULL AS distance_filled,
    trips.passenger_count IS NULL AND usual_passengers IS NOT NULL AS passengers_filled,
    trips.ratecodeid IS NULL AND usual_code IS NOT NULL AS ratecode_filled
FROM zone_trips AS trips
LEFT JOIN medians USING (pulocationid, dolocationid)
LEFT JOIN modes USING (pulocationid, dolocationid)
