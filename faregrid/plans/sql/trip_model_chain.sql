-- Common table expressions shared by the reference queries: the loaded raw
-- trip table (current files plus conformed older files), staged trips and
-- zones, trips joined to both zone roles, and the numbered in-city fact.
raw_trip_table AS (
    SELECT hvfhs_license_num, dispatching_base_num, originating_base_num, request_datetime, on_scene_datetime, pickup_datetime, dropoff_datetime, pulocationid, dolocationid, trip_miles, trip_time, base_passenger_fare, tolls, bcf, sales_tax, congestion_surcharge, airport_fee, tips, driver_pay, shared_request_flag, shared_match_flag, access_a_ride_flag, wav_request_flag, wav_match_flag
    FROM raw_trips
    UNION ALL
    SELECT hvfhs_license_num, dispatching_base_num, originating_base_num, TRY_CAST(NULLIF(request_datetime, 'NaT') AS TIMESTAMP) AS request_datetime, TRY_CAST(NULLIF(on_scene_datetime, 'NaT') AS TIMESTAMP) AS on_scene_datetime, TRY_CAST(NULLIF(pickup_datetime, 'NaT') AS TIMESTAMP) AS pickup_datetime, TRY_CAST(NULLIF(dropoff_datetime, 'NaT') AS TIMESTAMP) AS dropoff_datetime, CAST(pulocationid AS BIGINT) AS pulocationid, CAST(dolocationid AS BIGINT) AS dolocationid, trip_miles, CAST(trip_time AS BIGINT) AS trip_time, base_passenger_fare, tolls, bcf, sales_tax, congestion_surcharge, CAST(NULL AS DOUBLE) AS airport_fee, tips, driver_pay, shared_request_flag, shared_match_flag, access_a_ride_flag, wav_request_flag, wav_match_flag
    FROM legacy_trips
),
stg_trips AS (
    SELECT
        CASE WHEN hvfhs_license_num = 'HV0003' THEN 'Uber'
             WHEN hvfhs_license_num = 'HV0005' THEN 'Lyft'
             ELSE 'Other' END AS company,
        pulocationid AS pickup_zone_id,
        dolocationid AS dropoff_zone_id,
        pickup_datetime,
        dropoff_datetime,
        trip_miles,
        trip_time AS trip_duration_seconds,
        CAST(ROUND(CAST(CAST(trip_time / 60.0::DOUBLE AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS trip_duration_minutes,
        base_passenger_fare, tolls, sales_tax, congestion_surcharge, airport_fee, tips, driver_pay,
        CAST(ROUND(CAST(CAST(base_passenger_fare + tolls + sales_tax + congestion_surcharge + COALESCE(airport_fee, 0.0::DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS total_fare,
        shared_request_flag,
        wav_request_flag
    FROM raw_trip_table
    WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
      AND trip_miles > 0 AND base_passenger_fare > 0
),
stg_zones AS (
    SELECT locationid AS zone_id, borough, zone AS zone_name, service_zone
    FROM raw_zones
    WHERE locationid IS NOT NULL
),
joined_trips AS (
    SELECT
        t.company,
        t.pickup_zone_id, pz.zone_name AS pickup_zone, COALESCE(pz.borough, 'Unknown') AS pickup_borough,
        t.dropoff_zone_id, dz.zone_name AS dropoff_zone, COALESCE(dz.borough, 'Unknown') AS dropoff_borough,
        t.pickup_datetime, t.dropoff_datetime,
        CAST(t.pickup_datetime AS DATE) AS trip_date,
        CAST(dayofweek(t.pickup_datetime) + 1 AS INTEGER) AS day_of_week,
        CAST(hour(t.pickup_datetime) AS INTEGER) AS pickup_hour,
        strftime(t.pickup_datetime, '%b') AS month_name,
        CASE WHEN dayofweek(t.pickup_datetime) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS day_type,
        t.trip_miles, t.trip_duration_minutes, t.base_passenger_fare, t.total_fare, t.tips, t.driver_pay,
        t.tolls, t.congestion_surcharge,
        CASE WHEN t.trip_duration_minutes > 0
             THEN CAST((CAST(ROUND(t.trip_miles * 1000000) AS HUGEINT) * 12 + CAST(ROUND(t.trip_duration_minutes * 100) AS HUGEINT) * 10) // (CAST(ROUND(t.trip_duration_minutes * 100) AS HUGEINT) * 20) AS DOUBLE) / 100 END AS avg_speed_mph,
        CASE WHEN t.total_fare > 0
             THEN SIGN(t.tips) * CAST((CAST(ROUND(ABS(t.tips) * 1000000) AS HUGEINT) * 2 + CAST(ROUND(t.total_fare * 100) AS HUGEINT)) // (CAST(ROUND(t.total_fare * 100) AS HUGEINT) * 2) AS DOUBLE) / 100 ELSE 0.0::DOUBLE END AS tip_percentage,
        t.shared_request_flag, t.wav_request_flag
    FROM stg_trips t
    LEFT JOIN stg_zones pz ON t.pickup_zone_id = pz.zone_id
    LEFT JOIN stg_zones dz ON t.dropoff_zone_id = dz.zone_id
),
numbered_trips AS (
    SELECT
        ROW_NUMBER() OVER (ORDER BY pickup_datetime ASC NULLS LAST, pickup_zone_id ASC NULLS LAST, dropoff_zone_id ASC NULLS LAST, company ASC NULLS LAST, pickup_zone ASC NULLS LAST, pickup_borough ASC NULLS LAST, dropoff_zone ASC NULLS LAST, dropoff_borough ASC NULLS LAST, dropoff_datetime ASC NULLS LAST, trip_date ASC NULLS LAST, day_of_week ASC NULLS LAST, pickup_hour ASC NULLS LAST, month_name ASC NULLS LAST, day_type ASC NULLS LAST, trip_miles ASC NULLS LAST, trip_duration_minutes ASC NULLS LAST, base_passenger_fare ASC NULLS LAST, total_fare ASC NULLS LAST, tips ASC NULLS LAST, driver_pay ASC NULLS LAST, tolls ASC NULLS LAST, congestion_surcharge ASC NULLS LAST, avg_speed_mph ASC NULLS LAST, tip_percentage ASC NULLS LAST, shared_request_flag ASC NULLS LAST, wav_request_flag ASC NULLS LAST) AS trip_id,
        *
    FROM joined_trips
),
fct_trips AS (
    SELECT trip_id, company, pickup_zone_id, pickup_zone, pickup_borough, dropoff_zone_id, dropoff_zone, dropoff_borough, pickup_datetime, dropoff_datetime, trip_date, day_of_week, pickup_hour, month_name, day_type, trip_miles, trip_duration_minutes, base_passenger_fare, total_fare, tips, driver_pay, tolls, congestion_surcharge, avg_speed_mph, tip_percentage, shared_request_flag, wav_request_flag
    FROM numbered_trips
    WHERE pickup_borough NOT IN ('N/A', 'EWR', 'Unknown') AND dropoff_borough NOT IN ('N/A', 'EWR', 'Unknown')
)
