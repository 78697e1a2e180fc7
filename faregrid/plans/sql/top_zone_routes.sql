SELECT pickup_zone_id, dropoff_zone_id, trips, route_rank
FROM (
    SELECT pickup_zone_id, dropoff_zone_id, COUNT(*) AS trips,
           CAST(RANK() OVER (ORDER BY COUNT(*) DESC) AS INTEGER) AS route_rank
    FROM fct_trips GROUP BY pickup_zone_id, dropoff_zone_id
) r
WHERE route_rank <= 20
ORDER BY route_rank, pickup_zone_id, dropoff_zone_id
