WITH ends AS (
    SELECT 'pickup' AS trip_end, pickup_zone_id AS zone_id FROM stg_trips
    UNION ALL
    SELECT 'dropoff', dropoff_zone_id FROM stg_trips
)
SELECT trip_end, zone_id, COUNT(*) AS trips
FROM ends
WHERE zone_id IS NULL OR zone_id NOT IN (SELECT zone_id FROM stg_zones)
GROUP BY trip_end, zone_id
