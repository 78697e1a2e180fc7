SELECT borough, avg_pay_per_mile, avg_pay_per_hour,
       CAST(RANK() OVER (ORDER BY avg_pay_per_mile DESC NULLS LAST) AS INTEGER) AS mile_rank,
       CAST(RANK() OVER (ORDER BY avg_pay_per_hour DESC NULLS LAST) AS INTEGER) AS hour_rank,
       CAST(RANK() OVER (ORDER BY avg_pay_per_mile DESC NULLS LAST) - RANK() OVER (ORDER BY avg_pay_per_hour DESC NULLS LAST) AS INTEGER) AS rank_gap
FROM (SELECT pickup_borough AS borough,
       CAST(ROUND(CAST(CAST(AVG(driver_pay / trip_miles) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS avg_pay_per_mile,
       CAST(ROUND(CAST(CAST(AVG(driver_pay / NULLIF(trip_duration_minutes, 0) * 60.0::DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS avg_pay_per_hour
FROM fct_trips
WHERE pickup_borough NOT IN ('N/A', 'EWR', 'Unknown')
GROUP BY pickup_borough
ORDER BY avg_pay_per_mile DESC NULLS LAST, borough) r
