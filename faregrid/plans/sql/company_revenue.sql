SELECT company, COUNT(*) AS total_trips,
       CAST(ROUND(CAST(CAST(CAST(SUM(CAST(CAST(total_fare AS VARCHAR) AS DECIMAL(28,8))) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS gross_revenue,
       CAST(ROUND(CAST(CAST(CAST(SUM(CAST(CAST(total_fare AS VARCHAR) AS DECIMAL(28,8)) - CAST(CAST(driver_pay AS VARCHAR) AS DECIMAL(28,8))) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS platform_revenue,
       CAST(SIGN(SUM(CAST(ROUND(CAST(CAST(total_fare AS VARCHAR) AS DECIMAL(28,8)) * 100000000) AS HUGEINT))) * ((2 * ABS(SUM(CAST(ROUND(CAST(CAST(total_fare AS VARCHAR) AS DECIMAL(28,8)) * 100000000) AS HUGEINT))) * 100 + NULLIF(COUNT(total_fare), 0) * 100000000) // (2 * NULLIF(COUNT(total_fare), 0) * 100000000)) AS DOUBLE) / 100.0 AS avg_fare_per_trip
FROM fct_trips
GROUP BY company
