WITH g AS (
    SELECT company, COUNT(*) AS n,
           CAST(SUM(CAST(CAST(total_fare AS VARCHAR) AS DECIMAL(28,8))) AS DOUBLE) AS fare_sum,
           COUNT(total_fare) AS fare_n,
           SUM(CAST(ROUND((CAST(CAST(total_fare AS VARCHAR) AS DECIMAL(28,8)) - CAST(CAST(driver_pay AS VARCHAR) AS DECIMAL(28,8))) * 100000000) AS HUGEINT)) AS platform,
           SUM(CAST(ROUND(CAST(CAST(total_fare AS VARCHAR) AS DECIMAL(28,8)) * 100000000) AS HUGEINT)) AS fare_units
    FROM fct_trips GROUP BY company
), m AS (
    SELECT *, fare_sum / NULLIF(fare_n, 0) AS mean_fare FROM g
)
SELECT company,
       CAST(ROUND(CAST(CAST(CAST(n AS DOUBLE) * 100.0::DOUBLE / NULLIF(CAST(SUM(n) OVER () AS DOUBLE), 0) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS trip_share_pct,
       CAST(SIGN(platform) * SIGN(fare_units) * ((20000 * ABS(platform) + ABS(fare_units)) // (2 * NULLIF(ABS(fare_units), 0))) AS DOUBLE) / 100.0 AS platform_margin_pct,
       CAST(ROUND(CAST(CAST((mean_fare - MIN(mean_fare) OVER ()) / NULLIF(MIN(mean_fare) OVER (), 0) * 100.0::DOUBLE AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS fare_premium_pct
FROM m
