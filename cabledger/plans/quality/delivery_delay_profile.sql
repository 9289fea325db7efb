-- Late rows per whole week between their pickup date and their delivery.
SELECT
    floor((received_at::DATE - tpep_pickup_datetime::DATE) / 7)::INT AS weeks_late,
    count(*) AS row_count,
    100 * count(*) / sum(count(*)) OVER () AS share_pct,
    100 * sum(count(*)) OVER (ORDER BY weeks_late) / sum(count(*)) OVER () AS arrived_pct
FROM late_zone_trips
WHERE year(tpep_pickup_datetime) = 2024
GROUP BY weeks_late
