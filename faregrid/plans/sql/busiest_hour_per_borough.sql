SELECT pickup_borough, pickup_hour, trips
FROM (
    SELECT pickup_borough, pickup_hour, COUNT(*) AS trips,
           ROW_NUMBER() OVER (PARTITION BY pickup_borough ORDER BY COUNT(*) DESC, pickup_hour) AS r
    FROM fct_trips GROUP BY pickup_borough, pickup_hour
) h
WHERE r = 1
