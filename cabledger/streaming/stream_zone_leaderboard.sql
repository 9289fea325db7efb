-- Each month's ten busiest known pickup zones once all trips have arrived.
SELECT
    pickup_month,
    row_number() OVER (PARTITION BY pickup_month ORDER BY count(*) DESC, pulocationid)::INT AS place,
    pulocationid, zone_name, count(*) AS trips
FROM (SELECT date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month, pulocationid FROM zone_trips)
JOIN $zone_labels ON locationid = pulocationid
WHERE pickup_month IS NOT NULL
GROUP BY pickup_month, pulocationid, zone_name
QUALIFY place <= 10
