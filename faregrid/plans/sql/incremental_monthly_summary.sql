SELECT CAST(date_trunc('month', trip_date) AS DATE) AS month, company, pickup_borough, day_type,
       COUNT(*) AS total_trips,
       CAST(SIGN(SUM(CAST(ROUND(CAST(CAST(trip_miles AS VARCHAR) AS DECIMAL(28,8)) * 100000000) AS HUGEINT))) * ((2 * ABS(SUM(CAST(ROUND(CAST(CAST(trip_miles AS VARCHAR) AS DECIMAL(28,8)) * 100000000) AS HUGEINT))) * 100 + NULLIF(COUNT(trip_miles), 0) * 100000000) // (2 * NULLIF(COUNT(trip_miles), 0) * 100000000)) AS DOUBLE) / 100.0 AS avg_trip_miles,
       CAST(SIGN(SUM(CAST(ROUND(CAST(CAST(trip_duration_minutes AS VARCHAR) AS DECIMAL(28,8)) * 100000000) AS HUGEINT))) * ((2 * ABS(SUM(CAST(ROUND(CAST(CAST(trip_duration_minutes AS VARCHAR) AS DECIMAL(28,8)) * 100000000) AS HUGEINT))) * 100 + NULLIF(COUNT(trip_duration_minutes), 0) * 100000000) // (2 * NULLIF(COUNT(trip_duration_minutes), 0) * 100000000)) AS DOUBLE) / 100.0 AS avg_duration_minutes,
       CAST(SIGN(SUM(CAST(ROUND(CAST(CAST(avg_speed_mph AS VARCHAR) AS DECIMAL(28,8)) * 100000000) AS HUGEINT))) * ((2 * ABS(SUM(CAST(ROUND(CAST(CAST(avg_speed_mph AS VARCHAR) AS DECIMAL(28,8)) * 100000000) AS HUGEINT))) * 100 + NULLIF(COUNT(avg_speed_mph), 0) * 100000000) // (2 * NULLIF(COUNT(avg_speed_mph), 0) * 100000000)) AS DOUBLE) / 100.0 AS avg_speed_mph,
       CAST(ROUND(CAST(CAST(CAST(SUM(CAST(CAST(total_fare AS VARCHAR) AS DECIMAL(28,8))) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS total_revenue,
       CAST(SIGN(SUM(CAST(ROUND(CAST(CAST(total_fare AS VARCHAR) AS DECIMAL(28,8)) * 100000000) AS HUGEINT))) * ((2 * ABS(SUM(CAST(ROUND(CAST(CAST(total_fare AS VARCHAR) AS DECIMAL(28,8)) * 100000000) AS HUGEINT))) * 100 + NULLIF(COUNT(total_fare), 0) * 100000000) // (2 * NULLIF(COUNT(total_fare), 0) * 100000000)) AS DOUBLE) / 100.0 AS avg_fare,
       CAST(SIGN(SUM(CAST(ROUND(CAST(CAST(tip_percentage AS VARCHAR) AS DECIMAL(28,8)) * 100000000) AS HUGEINT))) * ((2 * ABS(SUM(CAST(ROUND(CAST(CAST(tip_percentage AS VARCHAR) AS DECIMAL(28,8)) * 100000000) AS HUGEINT))) * 100 + NULLIF(COUNT(tip_percentage), 0) * 100000000) // (2 * NULLIF(COUNT(tip_percentage), 0) * 100000000)) AS DOUBLE) / 100.0 AS avg_tip_pct,
       CAST(ROUND(CAST(CAST(CAST(SUM(CAST(CAST(driver_pay AS VARCHAR) AS DECIMAL(28,8))) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS total_driver_pay,
       CAST(SIGN(SUM(CAST(ROUND(CAST(CAST(driver_pay AS VARCHAR) AS DECIMAL(28,8)) * 100000000) AS HUGEINT))) * ((2 * ABS(SUM(CAST(ROUND(CAST(CAST(driver_pay AS VARCHAR) AS DECIMAL(28,8)) * 100000000) AS HUGEINT))) * 100 + NULLIF(COUNT(driver_pay), 0) * 100000000) // (2 * NULLIF(COUNT(driver_pay), 0) * 100000000)) AS DOUBLE) / 100.0 AS avg_driver_pay,
       CAST(SIGN(SUM(CAST(ROUND(CAST(CAST(driver_pay AS VARCHAR) AS DECIMAL(28,8)) * 100000000) AS HUGEINT))) * SIGN(SUM(CAST(ROUND(CAST(CAST(total_fare AS VARCHAR) AS DECIMAL(28,8)) * 100000000) AS HUGEINT))) * ((20000 * ABS(SUM(CAST(ROUND(CAST(CAST(driver_pay AS VARCHAR) AS DECIMAL(28,8)) * 100000000) AS HUGEINT))) + ABS(SUM(CAST(ROUND(CAST(CAST(total_fare AS VARCHAR) AS DECIMAL(28,8)) * 100000000) AS HUGEINT)))) // (2 * NULLIF(ABS(SUM(CAST(ROUND(CAST(CAST(total_fare AS VARCHAR) AS DECIMAL(28,8)) * 100000000) AS HUGEINT))), 0))) AS DOUBLE) / 100.0 AS driver_pay_pct
FROM fct_trips
GROUP BY 1, 2, 3, 4
