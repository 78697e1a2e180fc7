SELECT trip_date, company, COUNT(*) AS trips,
       CAST(ROUND(CAST(CAST(CAST(SUM(CAST(CAST(total_fare AS VARCHAR) AS DECIMAL(28,8))) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS revenue,
       CAST(ROUND(CAST(CAST(CAST(SUM(CAST(CAST(tips AS VARCHAR) AS DECIMAL(28,8))) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS tips,
       CAST(ROUND(CAST(CAST(CAST(SUM(CAST(CAST(driver_pay AS VARCHAR) AS DECIMAL(28,8))) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS driver_pay
FROM fct_trips
GROUP BY trip_date, company
