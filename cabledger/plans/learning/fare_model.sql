-- Least squares in two steps: distance is taken out of minutes and fare, then the rests are regressed.
WITH training AS (
    SELECT data_year, trip_distance AS miles, duration_minutes AS minutes, fare_amount AS fare
    FROM $derived_trips
    WHERE duration_minutes BETWEEN 1 AND 180 AND trip_distance > 0 AND trip_distance <= 100
        AND fare_amount > 0 AND fare_amount <= 500
),
fits AS (
    SELECT
        data_year,
        count(*) AS training_rows,
        CASE WHEN min(miles) < max(miles) AND min(minutes) < max(minutes) AND regr_r2(minutes, miles) < 1 - 1e-11
            THEN regr_slope(fare, delay)
        END AS per_minute,
        regr_slope(fare, miles) - per_minute * regr_slope(minutes, miles) AS per_mile,
        avg(fare) - per_mile * avg(miles) - per_minute * avg(minutes) AS base_fare,
        CASE WHEN per_minute IS NOT NULL AND min(fare) < max(fare) THEN regr_r2(fare, miles) + regr_r2(fare, delay) END
            AS r_squared
    FROM (
        SELECT *, minutes - miles * covar_pop(minutes, miles) OVER year / nullif(var_pop(miles) OVER year, 0) AS delay
        FROM training
        WINDOW year AS (PARTITION BY data_year)
    )
    GROUP BY data_year
)
SELECT data_year, training_rows, base_fare, per_mile, per_minute, r_squared FROM fits
