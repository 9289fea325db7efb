-- Trips of the zone layout with a duration, distance and total above 0.
SELECT *
FROM $derived_trips
WHERE data_year = 2024 AND seconds > 0 AND trip_distance > 0 AND total_amount > 0
