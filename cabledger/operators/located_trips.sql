-- Every trip of the coordinate layout with its great-circle distance and grid cells.
SELECT
    *,
    pickup_latitude BETWEEN 40.50 AND 40.95 AND pickup_longitude BETWEEN -74.25 AND -73.70
        AND dropoff_latitude BETWEEN 40.50 AND 40.95 AND dropoff_longitude BETWEEN -74.25 AND -73.70
        AS in_city,
    sin(radians(dropoff_latitude - pickup_latitude) / 2) ** 2
        + cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude))
        * sin(radians(dropoff_longitude - pickup_longitude) / 2) ** 2
        AS haversine,
    CASE WHEN in_city THEN 2 * 6371 * asin(sqrt(haversine)) END AS haversine_km,
    try_cast(floor(pickup_latitude * 100) AS INT) AS from_lat,
    try_cast(floor(pickup_longitude * 100) AS INT) AS from_lon,
    try_cast(floor(dropoff_latitude * 100) AS INT) AS to_lat,
    try_cast(floor(dropoff_longitude * 100) AS INT) AS to_lon
FROM $derived_trips
WHERE data_year = 2015
