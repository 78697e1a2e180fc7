SELECT pickup_borough, day_type, trip_volume,
       CAST(ROUND(CAST(CAST(CAST(trip_volume AS DOUBLE) * 100.0::DOUBLE / NULLIF(CAST(SUM(trip_volume) OVER (PARTITION BY day_type) AS DOUBLE), 0) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS pct_of_day_week
FROM (
    SELECT pickup_borough, day_type, COUNT(*) AS trip_volume
    FROM fct_trips
    WHERE pickup_borough NOT IN ('N/A', 'EWR', 'Unknown')
    GROUP BY pickup_borough, day_type
) g
ORDER BY pickup_borough, day_type, trip_volume DESC
