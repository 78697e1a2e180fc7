WITH w AS (
    SELECT CASE WHEN hvfhs_license_num = 'HV0003' THEN 'Uber'
                WHEN hvfhs_license_num = 'HV0005' THEN 'Lyft'
                ELSE 'Other' END AS company,
           pulocationid, dolocationid,
           CAST(trunc((epoch_us(pickup_datetime) - epoch_us(request_datetime)) / 1000000.0) AS BIGINT) AS to_pickup,
           CAST(trunc((epoch_us(on_scene_datetime) - epoch_us(request_datetime)) / 1000000.0) AS BIGINT) AS to_arrival
    FROM raw_trip_table
    WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL AND trip_miles > 0 AND base_passenger_fare > 0
), j AS (
    SELECT w.*, COALESCE(pz.borough, 'Unknown') AS pickup_borough, COALESCE(dz.borough, 'Unknown') AS dropoff_borough,
           CASE WHEN to_pickup >= 0 THEN to_pickup END AS wait_s,
           CASE WHEN to_arrival >= 0 THEN to_arrival END AS arrival_s
    FROM w
    LEFT JOIN stg_zones pz ON w.pulocationid = pz.zone_id
    LEFT JOIN stg_zones dz ON w.dolocationid = dz.zone_id
)
SELECT pickup_borough, company, COUNT(*) AS trips,
       CAST((2 * SUM(wait_s) * 100 + 60 * COUNT(wait_s)) // NULLIF(120 * COUNT(wait_s), 0) AS DOUBLE) / 100.0 AS avg_wait_min,
       CAST((2 * SUM(arrival_s) * 100 + 60 * COUNT(arrival_s)) // NULLIF(120 * COUNT(arrival_s), 0) AS DOUBLE) / 100.0 AS avg_arrival_min
FROM j
WHERE pickup_borough NOT IN ('N/A', 'EWR', 'Unknown') AND dropoff_borough NOT IN ('N/A', 'EWR', 'Unknown')
GROUP BY pickup_borough, company
