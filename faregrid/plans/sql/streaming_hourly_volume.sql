SELECT date_trunc('hour', pickup_datetime) AS window_start,
       date_trunc('hour', pickup_datetime) + INTERVAL 1 HOUR AS window_end,
       company, COUNT(*) AS trips
FROM stg_trips
GROUP BY 1, 2, 3
