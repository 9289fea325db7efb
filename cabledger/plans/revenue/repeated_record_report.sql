-- Rows that repeat an earlier one, and their totals, per year, vendor and pickup month.
SELECT
    data_year,
    vendorid,
    date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month,
    count(*) AS row_count,
    count(*) FILTER (copy_no > 1) AS repeated_rows,
    max(copy_no) AS most_copies,
    coalesce(sum(total_amount::VARCHAR::DECIMAL(20, 2) * 100) FILTER (copy_no > 1), 0)::BIGINT AS overcounted_cents
FROM (SELECT *, row_number() OVER (PARTITION BY trip) AS copy_no FROM $unified_trips AS trip)
GROUP BY ALL
