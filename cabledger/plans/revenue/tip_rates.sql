-- Tipping of paid trips by year, vendor and payment type.
SELECT
    data_year, vendorid, payment_type, count(*) AS trips, avg((tip_amount > 0)::INT) AS tipped_share,
    avg(tip_amount) AS avg_tip_amount, 100 * sum(tip_amount) / sum(fare_amount) AS tip_pct
FROM $unified_trips
WHERE trip_distance > 0 AND fare_amount > 0 AND tip_amount >= 0
GROUP BY ALL
