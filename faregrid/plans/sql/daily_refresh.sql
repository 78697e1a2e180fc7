WITH monthly_summary_ref AS (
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
           CAST(ROUND(CAST(CAST(CAST(SUM(CAST(CAST(driver_pay AS VARCHAR) AS DECIMAL(28,8))) AS DOUBLE) / NULLIF(CAST(SUM(CAST(CAST(total_fare AS VARCHAR) AS DECIMAL(28,8))) AS DOUBLE), 0) * 100.0::DOUBLE AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS driver_pay_pct
    FROM fct_trips
    GROUP BY 1, 2, 3, 4
), route_profitability_ref AS (
    SELECT pickup_borough, dropoff_borough,
           CAST(ROUND(CAST(CAST(AVG((total_fare + tips) / trip_miles) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS rev_per_mile,
           CAST(ROUND(CAST(CAST(AVG((total_fare + tips) / NULLIF(trip_duration_minutes, 0) * 60.0::DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS rev_per_hour,
           CAST(SIGN(SUM(CAST(ROUND(CAST(CAST(trip_miles AS VARCHAR) AS DECIMAL(28,8)) * 100000000) AS HUGEINT))) * ((2 * ABS(SUM(CAST(ROUND(CAST(CAST(trip_miles AS VARCHAR) AS DECIMAL(28,8)) * 100000000) AS HUGEINT))) * 100 + NULLIF(COUNT(trip_miles), 0) * 100000000) // (2 * NULLIF(COUNT(trip_miles), 0) * 100000000)) AS DOUBLE) / 100.0 AS route_distance,
           COUNT(*) AS total_trips
    FROM fct_trips
    GROUP BY pickup_borough, dropoff_borough
    HAVING COUNT(*) > 10 AND SUM(CAST(CAST(trip_miles AS VARCHAR) AS DECIMAL(28,8))) / COUNT(trip_miles) > 0.7
    ORDER BY rev_per_mile DESC NULLS LAST, pickup_borough, dropoff_borough
)
SELECT 'raw_trips' AS table_name, 'dispatching_base_num' AS column_name, 'not_null' AS check_name, 'error' AS severity, f AS failures, CASE WHEN f = 0 THEN 'pass' WHEN 'error' = 'warn' THEN 'warn' ELSE 'fail' END AS status FROM (SELECT CAST((SELECT COUNT(*) FILTER (WHERE dispatching_base_num IS NULL) FROM raw_trip_table) AS BIGINT) AS f)
UNION ALL
SELECT 'raw_trips' AS table_name, 'hvfhs_license_num' AS column_name, 'not_null' AS check_name, 'error' AS severity, f AS failures, CASE WHEN f = 0 THEN 'pass' WHEN 'error' = 'warn' THEN 'warn' ELSE 'fail' END AS status FROM (SELECT CAST((SELECT COUNT(*) FILTER (WHERE hvfhs_license_num IS NULL) FROM raw_trip_table) AS BIGINT) AS f)
UNION ALL
SELECT 'raw_trips' AS table_name, 'hvfhs_license_num' AS column_name, 'accepted_values' AS check_name, 'error' AS severity, f AS failures, CASE WHEN f = 0 THEN 'pass' WHEN 'error' = 'warn' THEN 'warn' ELSE 'fail' END AS status FROM (SELECT CAST((SELECT COUNT(DISTINCT hvfhs_license_num) FILTER (WHERE hvfhs_license_num IS NOT NULL AND hvfhs_license_num NOT IN ('HV0003', 'HV0005')) FROM raw_trip_table) AS BIGINT) AS f)
UNION ALL
SELECT 'raw_trips' AS table_name, 'pickup_datetime' AS column_name, 'not_null' AS check_name, 'error' AS severity, f AS failures, CASE WHEN f = 0 THEN 'pass' WHEN 'error' = 'warn' THEN 'warn' ELSE 'fail' END AS status FROM (SELECT CAST((SELECT COUNT(*) FILTER (WHERE pickup_datetime IS NULL) FROM raw_trip_table) AS BIGINT) AS f)
UNION ALL
SELECT 'raw_trips' AS table_name, 'dropoff_datetime' AS column_name, 'not_null' AS check_name, 'error' AS severity, f AS failures, CASE WHEN f = 0 THEN 'pass' WHEN 'error' = 'warn' THEN 'warn' ELSE 'fail' END AS status FROM (SELECT CAST((SELECT COUNT(*) FILTER (WHERE dropoff_datetime IS NULL) FROM raw_trip_table) AS BIGINT) AS f)
UNION ALL
SELECT 'raw_trips' AS table_name, 'pulocationid' AS column_name, 'not_null' AS check_name, 'error' AS severity, f AS failures, CASE WHEN f = 0 THEN 'pass' WHEN 'error' = 'warn' THEN 'warn' ELSE 'fail' END AS status FROM (SELECT CAST((SELECT COUNT(*) FILTER (WHERE pulocationid IS NULL) FROM raw_trip_table) AS BIGINT) AS f)
UNION ALL
SELECT 'raw_trips' AS table_name, 'dolocationid' AS column_name, 'not_null' AS check_name, 'error' AS severity, f AS failures, CASE WHEN f = 0 THEN 'pass' WHEN 'error' = 'warn' THEN 'warn' ELSE 'fail' END AS status FROM (SELECT CAST((SELECT COUNT(*) FILTER (WHERE dolocationid IS NULL) FROM raw_trip_table) AS BIGINT) AS f)
UNION ALL
SELECT 'raw_zones' AS table_name, 'locationid' AS column_name, 'unique' AS check_name, 'error' AS severity, f AS failures, CASE WHEN f = 0 THEN 'pass' WHEN 'error' = 'warn' THEN 'warn' ELSE 'fail' END AS status FROM (SELECT CAST((SELECT COUNT(*) FROM (SELECT locationid FROM raw_zones WHERE locationid IS NOT NULL GROUP BY locationid HAVING COUNT(*) > 1)) AS BIGINT) AS f)
UNION ALL
SELECT 'raw_zones' AS table_name, 'locationid' AS column_name, 'not_null' AS check_name, 'error' AS severity, f AS failures, CASE WHEN f = 0 THEN 'pass' WHEN 'error' = 'warn' THEN 'warn' ELSE 'fail' END AS status FROM (SELECT CAST((SELECT COUNT(*) FILTER (WHERE locationid IS NULL) FROM raw_zones) AS BIGINT) AS f)
UNION ALL
SELECT 'fct_trips' AS table_name, 'trip_id' AS column_name, 'unique' AS check_name, 'error' AS severity, f AS failures, CASE WHEN f = 0 THEN 'pass' WHEN 'error' = 'warn' THEN 'warn' ELSE 'fail' END AS status FROM (SELECT CAST((SELECT COUNT(*) FROM (SELECT trip_id FROM fct_trips WHERE trip_id IS NOT NULL GROUP BY trip_id HAVING COUNT(*) > 1)) AS BIGINT) AS f)
UNION ALL
SELECT 'fct_trips' AS table_name, 'trip_id' AS column_name, 'not_null' AS check_name, 'error' AS severity, f AS failures, CASE WHEN f = 0 THEN 'pass' WHEN 'error' = 'warn' THEN 'warn' ELSE 'fail' END AS status FROM (SELECT CAST((SELECT COUNT(*) FILTER (WHERE trip_id IS NULL) FROM fct_trips) AS BIGINT) AS f)
UNION ALL
SELECT 'fct_trips' AS table_name, 'company' AS column_name, 'not_null' AS check_name, 'error' AS severity, f AS failures, CASE WHEN f = 0 THEN 'pass' WHEN 'error' = 'warn' THEN 'warn' ELSE 'fail' END AS status FROM (SELECT CAST((SELECT COUNT(*) FILTER (WHERE company IS NULL) FROM fct_trips) AS BIGINT) AS f)
UNION ALL
SELECT 'fct_trips' AS table_name, 'company' AS column_name, 'accepted_values' AS check_name, 'error' AS severity, f AS failures, CASE WHEN f = 0 THEN 'pass' WHEN 'error' = 'warn' THEN 'warn' ELSE 'fail' END AS status FROM (SELECT CAST((SELECT COUNT(DISTINCT company) FILTER (WHERE company IS NOT NULL AND company NOT IN ('Uber', 'Lyft')) FROM fct_trips) AS BIGINT) AS f)
UNION ALL
SELECT 'fct_trips' AS table_name, 'pickup_datetime' AS column_name, 'not_null' AS check_name, 'error' AS severity, f AS failures, CASE WHEN f = 0 THEN 'pass' WHEN 'error' = 'warn' THEN 'warn' ELSE 'fail' END AS status FROM (SELECT CAST((SELECT COUNT(*) FILTER (WHERE pickup_datetime IS NULL) FROM fct_trips) AS BIGINT) AS f)
UNION ALL
SELECT 'fct_trips' AS table_name, 'pickup_borough' AS column_name, 'not_null' AS check_name, 'warn' AS severity, f AS failures, CASE WHEN f = 0 THEN 'pass' WHEN 'warn' = 'warn' THEN 'warn' ELSE 'fail' END AS status FROM (SELECT CAST((SELECT COUNT(*) FILTER (WHERE pickup_borough IS NULL) FROM fct_trips) AS BIGINT) AS f)
UNION ALL
SELECT 'fct_trips' AS table_name, 'dropoff_borough' AS column_name, 'not_null' AS check_name, 'warn' AS severity, f AS failures, CASE WHEN f = 0 THEN 'pass' WHEN 'warn' = 'warn' THEN 'warn' ELSE 'fail' END AS status FROM (SELECT CAST((SELECT COUNT(*) FILTER (WHERE dropoff_borough IS NULL) FROM fct_trips) AS BIGINT) AS f)
UNION ALL
SELECT 'monthly_summary' AS table_name, 'company' AS column_name, 'not_null' AS check_name, 'error' AS severity, f AS failures, CASE WHEN f = 0 THEN 'pass' WHEN 'error' = 'warn' THEN 'warn' ELSE 'fail' END AS status FROM (SELECT CAST((SELECT COUNT(*) FILTER (WHERE company IS NULL) FROM monthly_summary_ref) AS BIGINT) AS f)
UNION ALL
SELECT 'monthly_summary' AS table_name, 'company' AS column_name, 'accepted_values' AS check_name, 'error' AS severity, f AS failures, CASE WHEN f = 0 THEN 'pass' WHEN 'error' = 'warn' THEN 'warn' ELSE 'fail' END AS status FROM (SELECT CAST((SELECT COUNT(DISTINCT company) FILTER (WHERE company IS NOT NULL AND company NOT IN ('Uber', 'Lyft')) FROM monthly_summary_ref) AS BIGINT) AS f)
UNION ALL
SELECT 'monthly_summary' AS table_name, 'pickup_borough' AS column_name, 'not_null' AS check_name, 'warn' AS severity, f AS failures, CASE WHEN f = 0 THEN 'pass' WHEN 'warn' = 'warn' THEN 'warn' ELSE 'fail' END AS status FROM (SELECT CAST((SELECT COUNT(*) FILTER (WHERE pickup_borough IS NULL) FROM monthly_summary_ref) AS BIGINT) AS f)
UNION ALL
SELECT 'route_profitability' AS table_name, 'pickup_borough' AS column_name, 'not_null' AS check_name, 'error' AS severity, f AS failures, CASE WHEN f = 0 THEN 'pass' WHEN 'error' = 'warn' THEN 'warn' ELSE 'fail' END AS status FROM (SELECT CAST((SELECT COUNT(*) FILTER (WHERE pickup_borough IS NULL) FROM route_profitability_ref) AS BIGINT) AS f)
UNION ALL
SELECT 'route_profitability' AS table_name, 'dropoff_borough' AS column_name, 'not_null' AS check_name, 'error' AS severity, f AS failures, CASE WHEN f = 0 THEN 'pass' WHEN 'error' = 'warn' THEN 'warn' ELSE 'fail' END AS status FROM (SELECT CAST((SELECT COUNT(*) FILTER (WHERE dropoff_borough IS NULL) FROM route_profitability_ref) AS BIGINT) AS f)
