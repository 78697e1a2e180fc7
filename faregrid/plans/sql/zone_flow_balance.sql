WITH ups AS (
    SELECT pickup_zone_id AS zone_id, COUNT(*) AS pickups FROM fct_trips
    WHERE pickup_zone_id IS NOT NULL GROUP BY 1
), downs AS (
    SELECT dropoff_zone_id AS zone_id, COUNT(*) AS dropoffs FROM fct_trips
    WHERE dropoff_zone_id IS NOT NULL GROUP BY 1
)
SELECT COALESCE(u.zone_id, d.zone_id) AS zone_id,
       COALESCE(u.pickups, 0) AS pickups,
       COALESCE(d.dropoffs, 0) AS dropoffs,
       COALESCE(u.pickups, 0) - COALESCE(d.dropoffs, 0) AS net
FROM ups u FULL OUTER JOIN downs d ON u.zone_id = d.zone_id
