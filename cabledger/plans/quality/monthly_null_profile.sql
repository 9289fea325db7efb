-- The nulls of each column of the 2024 trips, per vendor and month.
SELECT
    vendor AS vendorid, pickup_month, column_name, count(*) AS row_count,
    count(*) FILTER (is_null) AS null_count, 100 * null_count / row_count AS null_pct
FROM (
    SELECT vendorid AS vendor, date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month, COLUMNS(*) IS NULL
    FROM zone_trips
) UNPIVOT (is_null FOR column_name IN (COLUMNS(* EXCLUDE (vendor, pickup_month))))
GROUP BY vendor, pickup_month, column_name
