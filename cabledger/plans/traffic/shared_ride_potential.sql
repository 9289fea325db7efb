-- The distinct rides of each pickup cell and hour, and those with a partner near in time and at both ends.
WITH rides AS MATERIALIZED (
    SELECT row_number() OVER () AS ride_no, *
    FROM (
        SELECT DISTINCT
            epoch(date_trunc('second', tpep_pickup_datetime))::BIGINT AS began, seconds, from_lat, from_lon, pickup_hour,
            radians(pickup_latitude) AS lat1, radians(pickup_longitude) AS lon1,
            radians(dropoff_latitude) AS lat2, radians(dropoff_longitude) AS lon2
        FROM $measurable_trips
    )
), partnered AS (
    SELECT DISTINCT a.ride_no
    FROM rides AS a
    JOIN rides AS b ON b.began BETWEEN a.began - 600 AND a.began + 600
    WHERE a.ride_no <> b.ride_no
        AND 2 * 6371 * asin(sqrt(
            sin((a.lat1 - b.lat1) / 2) ** 2 + cos(a.lat1) * cos(b.lat1) * sin((a.lon1 - b.lon1) / 2) ** 2
        )) <= 0.5
        AND 2 * 6371 * asin(sqrt(
            sin((a.lat2 - b.lat2) / 2) ** 2 + cos(a.lat2) * cos(b.lat2) * sin((a.lon2 - b.lon2) / 2) ** 2
        )) <= 1
)
SELECT
    from_lat AS cell_lat, from_lon AS cell_lon, pickup_hour,
    count(*) AS rides,
    count(partnered.ride_no) AS shareable_rides,
    shareable_rides / count(*) AS shareable_share
FROM rides LEFT JOIN partnered ON rides.ride_no = partnered.ride_no
GROUP BY from_lat, from_lon, pickup_hour
