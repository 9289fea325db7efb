-- The effect of each trip's newest delivered version on its month's revenue.
WITH winners AS (
    SELECT *, row_number() OVER () AS trip_no FROM $late_trip_upsert WHERE received_at IS NOT NULL
), trips AS (
    SELECT
        date_trunc('month', any_value(late.tpep_pickup_datetime))::DATE AS pickup_month,
        coalesce(any_value(late.total_amount)::VARCHAR::DECIMAL(20, 2), 0) AS new_total,
        coalesce(sum(stored.total_amount::VARCHAR::DECIMAL(20, 2)), 0) AS old_total,
        count(stored.found) AS old_rows,
        list(DISTINCT coalesce(stored.total_amount::VARCHAR::DECIMAL(20, 2), 0)) AS old_totals
    FROM winners AS late
    LEFT JOIN (SELECT *, true AS found FROM zone_trips) AS stored
        ON late.vendorid IS NOT DISTINCT FROM stored.vendorid
        AND late.tpep_pickup_datetime IS NOT DISTINCT FROM stored.tpep_pickup_datetime
        AND late.tpep_dropoff_datetime IS NOT DISTINCT FROM stored.tpep_dropoff_datetime
        AND late.pulocationid IS NOT DISTINCT FROM stored.pulocationid
        AND late.dolocationid IS NOT DISTINCT FROM stored.dolocationid
        AND coalesce(late.total_amount < 0, false) = coalesce(stored.total_amount < 0, false)
    GROUP BY trip_no
)
SELECT
    pickup_month,
    CASE
        WHEN old_rows = 0 THEN 'added'
        WHEN old_totals = [new_total] THEN if(old_rows = 1, 'unchanged', 'deduplicated')
        WHEN new_total = 0 THEN 'voided'
        ELSE 'corrected'
    END AS effect,
    count(*) AS trips,
    sum(old_rows)::BIGINT AS replaced_rows,
    (sum(new_total - old_total) * 100)::BIGINT AS change_cents
FROM trips
GROUP BY ALL
