SELECT strftime(make_timestamp(2000, 1, 1, pickup_hour, 0, 0), '%I %p') AS hour_of_day,
       COUNT(*) AS trip_volume
FROM fct_trips
GROUP BY pickup_hour
ORDER BY trip_volume DESC, pickup_hour
