-- Refunds and charges per trip and amount.
SELECT
    vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, abs(total_amount) AS amount,
    count(*) FILTER (total_amount < 0) AS refund_rows,
    count(*) FILTER (total_amount > 0) AS charge_rows,
    greatest(refund_rows - charge_rows, 0) AS unmatched_refunds
FROM zone_trips
GROUP BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, amount
HAVING refund_rows > 0
