-- Measurable midday trips and their mean great-circle distance per hour.
SELECT pickup_hour, count(*) AS trips, avg(haversine_km) AS avg_distance_km
FROM $measurable_trips
WHERE pickup_hour BETWEEN 11 AND 13
GROUP BY ALL
