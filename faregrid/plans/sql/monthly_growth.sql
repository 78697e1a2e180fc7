WITH g AS (
    SELECT company, CAST(date_trunc('month', trip_date) AS DATE) AS month, COUNT(*) AS trips,
           CAST(ROUND(CAST(CAST(CAST(SUM(CAST(CAST(total_fare AS VARCHAR) AS DECIMAL(28,8))) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS revenue
    FROM fct_trips GROUP BY 1, 2
)
SELECT g.company, g.month, g.trips, g.revenue,
       CAST(ROUND(CAST(CAST((g.trips - p.trips) * 100.0::DOUBLE / p.trips AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS trips_change_pct
FROM g LEFT JOIN g p ON p.company = g.company AND p.month = CAST(g.month - INTERVAL 1 MONTH AS DATE)
