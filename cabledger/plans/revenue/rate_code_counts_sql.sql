-- Paid 2015 trips per rate code.
SELECT ratecodeid, count(*) AS trips FROM coord_trips WHERE trip_distance > 0 AND fare_amount > 0 GROUP BY ALL
