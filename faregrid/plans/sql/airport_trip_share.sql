WITH ap AS (
    SELECT DISTINCT zone_id FROM stg_zones WHERE service_zone = 'Airports'
), f AS (
    SELECT company, total_fare,
           COALESCE(pickup_zone_id IN (SELECT zone_id FROM ap), FALSE)
           OR COALESCE(dropoff_zone_id IN (SELECT zone_id FROM ap), FALSE) AS is_airport
    FROM fct_trips
)
SELECT company, COUNT(*) AS trips,
       COUNT(*) FILTER (WHERE is_airport) AS airport_trips,
       CAST(ROUND(CAST(CAST(CAST(COUNT(*) FILTER (WHERE is_airport) AS DOUBLE) * 100.0::DOUBLE / NULLIF(CAST(COUNT(*) AS DOUBLE), 0) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS airport_trip_pct,
       CAST(ROUND(CAST(CAST(CAST(SUM(CASE WHEN is_airport THEN CAST(CAST(total_fare AS VARCHAR) AS DECIMAL(28,8)) END) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS airport_revenue,
       CAST(SIGN(SUM(CAST(ROUND(CAST(CAST(CASE WHEN is_airport THEN total_fare END AS VARCHAR) AS DECIMAL(28,8)) * 100000000) AS HUGEINT))) * SIGN(SUM(CAST(ROUND(CAST(CAST(total_fare AS VARCHAR) AS DECIMAL(28,8)) * 100000000) AS HUGEINT))) * ((20000 * ABS(SUM(CAST(ROUND(CAST(CAST(CASE WHEN is_airport THEN total_fare END AS VARCHAR) AS DECIMAL(28,8)) * 100000000) AS HUGEINT))) + ABS(SUM(CAST(ROUND(CAST(CAST(total_fare AS VARCHAR) AS DECIMAL(28,8)) * 100000000) AS HUGEINT)))) // (2 * NULLIF(ABS(SUM(CAST(ROUND(CAST(CAST(total_fare AS VARCHAR) AS DECIMAL(28,8)) * 100000000) AS HUGEINT))), 0))) AS DOUBLE) / 100.0 AS airport_revenue_pct
FROM f
GROUP BY company
