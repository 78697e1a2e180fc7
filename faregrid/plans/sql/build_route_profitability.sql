SELECT pickup_borough, dropoff_borough,
       CAST(ROUND(CAST(CAST(AVG((total_fare + tips) / trip_miles) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS rev_per_mile,
       CAST(ROUND(CAST(CAST(AVG((total_fare + tips) / NULLIF(trip_duration_minutes, 0) * 60.0::DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS rev_per_hour,
       CAST(SIGN(SUM(CAST(ROUND(CAST(CAST(trip_miles AS VARCHAR) AS DECIMAL(28,8)) * 100000000) AS HUGEINT))) * ((2 * ABS(SUM(CAST(ROUND(CAST(CAST(trip_miles AS VARCHAR) AS DECIMAL(28,8)) * 100000000) AS HUGEINT))) * 100 + NULLIF(COUNT(trip_miles), 0) * 100000000) // (2 * NULLIF(COUNT(trip_miles), 0) * 100000000)) AS DOUBLE) / 100.0 AS route_distance,
       COUNT(*) AS total_trips
FROM fct_trips
GROUP BY pickup_borough, dropoff_borough
HAVING COUNT(*) > 10 AND SUM(CAST(CAST(trip_miles AS VARCHAR) AS DECIMAL(28,8))) / COUNT(trip_miles) > 0.7
ORDER BY rev_per_mile DESC NULLS LAST, pickup_borough, dropoff_borough
