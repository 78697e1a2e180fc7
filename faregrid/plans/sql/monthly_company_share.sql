SELECT month, company, trips,
       CAST(ROUND(CAST(CAST(CAST(trips AS DOUBLE) * 100.0::DOUBLE / NULLIF(CAST(SUM(trips) OVER (PARTITION BY month) AS DOUBLE), 0) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS share_pct
FROM (
    SELECT CAST(date_trunc('month', trip_date) AS DATE) AS month, company, COUNT(*) AS trips
    FROM fct_trips GROUP BY 1, 2
) g
ORDER BY month, company
