-- The measurable trips with their distance, speed, detour and congestion flag.
SELECT
    vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, km AS trip_distance_km, duration_minutes, speed_kmh,
    duration_minutes / km AS duration_per_km, haversine_km, km - haversine_km AS distance_gap_km,
    km / haversine_km AS detour_ratio, congested AS congestion_candidate
FROM $measurable_trips
