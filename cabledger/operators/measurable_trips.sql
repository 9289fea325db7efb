-- Trips of the coordinate layout that were travelled in the city between points over 0.2 km apart.
SELECT *, (speed_kmh < 10 AND km >= 1)::INT AS congested
FROM $located_trips
WHERE seconds > 0 AND trip_distance > 0 AND in_city AND haversine_km > 0.2
