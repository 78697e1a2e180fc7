SELECT pickup_borough,
       CAST(SIGN(SUM(CAST(ROUND(CAST(CAST(total_fare AS VARCHAR) AS DECIMAL(28,8)) * 100000000) AS HUGEINT))) * ((2 * ABS(SUM(CAST(ROUND(CAST(CAST(total_fare AS VARCHAR) AS DECIMAL(28,8)) * 100000000) AS HUGEINT))) * 100 + NULLIF(COUNT(total_fare), 0) * 100000000) // (2 * NULLIF(COUNT(total_fare), 0) * 100000000)) AS DOUBLE) / 100.0 AS avg_fare,
       COUNT(*) AS total_trips,
       (SELECT CAST(SIGN(SUM(CAST(ROUND(CAST(CAST(total_fare AS VARCHAR) AS DECIMAL(28,8)) * 100000000) AS HUGEINT))) * ((2 * ABS(SUM(CAST(ROUND(CAST(CAST(total_fare AS VARCHAR) AS DECIMAL(28,8)) * 100000000) AS HUGEINT))) * 100 + NULLIF(COUNT(total_fare), 0) * 100000000) // (2 * NULLIF(COUNT(total_fare), 0) * 100000000)) AS DOUBLE) / 100.0 FROM fct_trips) AS total_avg_fare
FROM fct_trips
GROUP BY pickup_borough
ORDER BY avg_fare ASC NULLS LAST, pickup_borough
