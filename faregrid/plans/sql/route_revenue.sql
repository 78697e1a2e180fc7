SELECT pickup_borough, dropoff_borough,
       CAST(ROUND(CAST(CAST(AVG((total_fare + tips) / trip_miles) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS rev_per_mile,
       CAST(ROUND(CAST(CAST(AVG((total_fare + tips) / NULLIF(trip_duration_minutes, 0) * 60.0::DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS rev_per_hour,
       COUNT(*) AS total_trips
FROM fct_trips
GROUP BY pickup_borough, dropoff_borough
ORDER BY rev_per_mile DESC NULLS LAST, pickup_borough, dropoff_borough
