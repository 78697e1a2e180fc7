SELECT pickup_borough, pickup_hour,
       CAST(SIGN(SUM(CAST(ROUND(CAST(CAST(avg_speed_mph AS VARCHAR) AS DECIMAL(28,8)) * 100000000) AS HUGEINT))) * ((2 * ABS(SUM(CAST(ROUND(CAST(CAST(avg_speed_mph AS VARCHAR) AS DECIMAL(28,8)) * 100000000) AS HUGEINT))) * 100 + NULLIF(COUNT(avg_speed_mph), 0) * 100000000) // (2 * NULLIF(COUNT(avg_speed_mph), 0) * 100000000)) AS DOUBLE) / 100.0 AS avg_speed_mph,
       COUNT(*) AS trips
FROM fct_trips
GROUP BY pickup_borough, pickup_hour
