SELECT pickup_borough, pickup_zone_id, trips, zone_rank
FROM (
    SELECT pickup_borough, pickup_zone_id, COUNT(*) AS trips,
           CAST(RANK() OVER (PARTITION BY pickup_borough ORDER BY COUNT(*) DESC) AS INTEGER) AS zone_rank
    FROM fct_trips GROUP BY pickup_borough, pickup_zone_id
) r
WHERE zone_rank <= 5
ORDER BY pickup_borough, zone_rank, pickup_zone_id
