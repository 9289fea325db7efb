-- Billed totals against the sum of their charges, in cents.
WITH amounts AS (
    SELECT data_year, vendorid, (COLUMNS('_amount|extra|mta_tax|surcharge')::VARCHAR::DECIMAL(18, 2) * 100)::BIGINT
    FROM $unified_trips
),
gaps AS (
    SELECT *, total_amount - (fare_amount + extra + mta_tax + tip_amount + tolls_amount + improvement_surcharge) AS gap
    FROM amounts
)
SELECT
    data_year,
    vendorid,
    CASE sign(gap) WHEN 0 THEN 'equal' WHEN 1 THEN 'total_higher' WHEN -1 THEN 'total_lower' ELSE 'incomplete' END
        AS outcome,
    count(*) AS row_count,
    sum(gap)::BIGINT AS gap_cents
FROM gaps
GROUP BY ALL
