WITH g AS (
    SELECT pickup_borough, COUNT(*) AS n,
           SUM(CAST(CAST(total_fare AS VARCHAR) AS DECIMAL(28,8))) AS fare_sum, COUNT(total_fare) AS fare_n
    FROM fct_trips GROUP BY pickup_borough
), m AS (
    SELECT *, CAST(fare_sum AS DOUBLE) / NULLIF(fare_n, 0) AS own,
           CAST(SUM(fare_sum) OVER () AS DOUBLE) / NULLIF(SUM(fare_n) OVER (), 0) AS market
    FROM g
)
SELECT pickup_borough,
       CAST(ROUND(CAST(CAST(CAST(n AS DOUBLE) * 100.0::DOUBLE / NULLIF(CAST(SUM(n) OVER () AS DOUBLE), 0) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS trip_share_pct,
       CAST(ROUND(CAST(CAST(own - market AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS fare_gap,
       own < market AS below_market
FROM m
