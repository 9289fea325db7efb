-- The thirteen busiest known pickup zones of each hour, for weekdays and weekends.
SELECT
    is_weekend, pickup_hour,
    row_number() OVER (slot ORDER BY count(*) DESC, pulocationid)::INT AS place,
    pulocationid, zone_name,
    count(*) AS trips,
    100 * count(*) / sum(count(*)) OVER slot AS share_pct
FROM $valid_trips JOIN $zone_labels ON locationid = pulocationid
GROUP BY is_weekend, pickup_hour, pulocationid, zone_name
WINDOW slot AS (PARTITION BY is_weekend, pickup_hour)
QUALIFY place <= 13
