SELECT pickup_borough, day_type, pickup_hour, COUNT(*) AS trips
FROM fct_trips
GROUP BY pickup_borough, day_type, pickup_hour
