SELECT company, COUNT(*) AS staged_trips,
       COUNT(*) FILTER (WHERE dropoff_datetime < pickup_datetime) AS backwards,
       COUNT(*) FILTER (WHERE trip_duration_seconds IS NOT NULL AND abs(trip_duration_seconds - CAST(trunc((epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 1000000.0) AS BIGINT)) > 60) AS mismatched
FROM stg_trips
GROUP BY company
