SELECT company,
       CAST(ROUND(CAST(CAST(AVG(driver_pay * 100.0::DOUBLE / NULLIF(total_fare, 0)) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS pct_to_driver
FROM fct_trips
GROUP BY company
ORDER BY pct_to_driver DESC NULLS LAST, company
