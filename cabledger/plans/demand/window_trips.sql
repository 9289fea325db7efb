-- The valid trips in the days and hours of window 245.
SELECT *
FROM $valid_trips
WHERE year(pickup_date) = 2024 AND day(pickup_date) BETWEEN 12 AND 14 AND pickup_hour BETWEEN 5 AND 8
