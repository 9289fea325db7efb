-- Valid trips billed beyond the quartile fences of their route.
WITH billed AS (SELECT *, (total_amount::VARCHAR::DECIMAL(18, 2) * 100)::BIGINT AS total_cents FROM $routed_trips),
quartiles AS (
    SELECT
        pulocationid, dolocationid,
        list_sort(list(total_cents))[(count(*) + 3) // 4] AS q1_cents,
        list_sort(list(total_cents))[(3 * count(*) + 3) // 4] AS q3_cents
    FROM billed
    GROUP BY pulocationid, dolocationid
    HAVING count(*) >= 5
)
SELECT
    vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, total_cents, q1_cents, q3_cents,
    CASE WHEN total_cents > q3_cents THEN 'high' ELSE 'low' END AS side
FROM billed JOIN quartiles USING (pulocationid, dolocationid)
WHERE total_cents NOT BETWEEN q1_cents - 1.5 * (q3_cents - q1_cents) AND q3_cents + 1.5 * (q3_cents - q1_cents)
