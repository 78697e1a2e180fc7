WITH daily AS (
    SELECT company, trip_date, COUNT(*) AS trips FROM fct_trips GROUP BY 1, 2
), spans AS (
    SELECT company, MIN(trip_date) AS first_date, MAX(trip_date) AS last_date FROM daily GROUP BY 1
), calendar AS (
    SELECT company, CAST(UNNEST(generate_series(first_date, last_date, INTERVAL 1 DAY)) AS DATE) AS trip_date
    FROM spans
), filled AS (
    SELECT c.company, c.trip_date, COALESCE(d.trips, 0) AS trips
    FROM calendar c LEFT JOIN daily d ON c.company = d.company AND c.trip_date = d.trip_date
)
SELECT company, trip_date, trips,
       CAST(SUM(trips) OVER (PARTITION BY company ORDER BY trip_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS trips_7d,
       CAST(ROUND(CAST(CAST(CAST(SUM(trips) OVER (PARTITION BY company ORDER BY trip_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DOUBLE) / 7.0::DOUBLE AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS avg_7d
FROM filled
