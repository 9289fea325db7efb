-- The hourly load once all trips have arrived.
SELECT pickup_date, pickup_hour, trips, unique_pickup_zones, avg_duration_minutes, total_revenue
FROM $hourly_load_all_hours
