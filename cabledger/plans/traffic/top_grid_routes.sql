-- The three most travelled pairs of cells in each band of the day.
SELECT
    time_band,
    row_number() OVER (PARTITION BY time_band ORDER BY count(*) DESC, from_lat, from_lon, to_lat, to_lon)::INT AS place,
    from_lat, from_lon, to_lat, to_lon, count(*) AS trips, avg(duration_minutes) AS avg_duration_minutes
FROM $measurable_trips
GROUP BY time_band, from_lat, from_lon, to_lat, to_lon
QUALIFY place <= 3
