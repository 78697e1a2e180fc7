SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month, COUNT(*) AS trips
FROM raw_trip_table
WHERE pickup_datetime < TIMESTAMP '2023-01-01 00:00:00' OR pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00'
GROUP BY 1
