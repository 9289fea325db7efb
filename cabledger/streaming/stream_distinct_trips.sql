-- Each distinct 2024 record once.
SELECT DISTINCT * FROM zone_trips
