WITH g AS (
    SELECT pickup_borough,
           COUNT(*) FILTER (WHERE day_type = 'Weekday') AS wd,
           COUNT(*) FILTER (WHERE day_type = 'Weekend') AS we
    FROM fct_trips GROUP BY pickup_borough
), p AS (
    SELECT pickup_borough,
           CAST(ROUND(CAST(CAST(CAST(wd AS DOUBLE) * 100.0::DOUBLE / NULLIF(CAST(SUM(wd) OVER () AS DOUBLE), 0) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS weekday_pct,
           CAST(ROUND(CAST(CAST(CAST(we AS DOUBLE) * 100.0::DOUBLE / NULLIF(CAST(SUM(we) OVER () AS DOUBLE), 0) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS weekend_pct
    FROM g
)
SELECT pickup_borough, weekday_pct, weekend_pct, CAST(ROUND(CAST(CAST(weekend_pct - weekday_pct AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS shift_pct
FROM p
