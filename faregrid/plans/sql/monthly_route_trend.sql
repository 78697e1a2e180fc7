SELECT month, pickup_borough, dropoff_borough, total_trips, rev_per_mile, rev_per_hour,
       CAST(RANK() OVER (PARTITION BY month ORDER BY rev_per_mile DESC NULLS LAST) AS INTEGER) AS mile_rank
FROM (
    SELECT CAST(date_trunc('month', trip_date) AS DATE) AS month, pickup_borough, dropoff_borough,
           COUNT(*) AS total_trips,
           CAST(ROUND(CAST(CAST(AVG((total_fare + tips) / trip_miles) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS rev_per_mile,
           CAST(ROUND(CAST(CAST(AVG((total_fare + tips) / NULLIF(trip_duration_minutes, 0) * 60.0::DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS rev_per_hour
    FROM fct_trips
    GROUP BY 1, 2, 3
) g
