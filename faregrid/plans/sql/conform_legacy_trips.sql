SELECT hvfhs_license_num, dispatching_base_num, originating_base_num, TRY_CAST(NULLIF(request_datetime, 'NaT') AS TIMESTAMP) AS request_datetime, TRY_CAST(NULLIF(on_scene_datetime, 'NaT') AS TIMESTAMP) AS on_scene_datetime, TRY_CAST(NULLIF(pickup_datetime, 'NaT') AS TIMESTAMP) AS pickup_datetime, TRY_CAST(NULLIF(dropoff_datetime, 'NaT') AS TIMESTAMP) AS dropoff_datetime, CAST(pulocationid AS BIGINT) AS pulocationid, CAST(dolocationid AS BIGINT) AS dolocationid, trip_miles, CAST(trip_time AS BIGINT) AS trip_time, base_passenger_fare, tolls, bcf, sales_tax, congestion_surcharge, CAST(NULL AS DOUBLE) AS airport_fee, tips, driver_pay, shared_request_flag, shared_match_flag, access_a_ride_flag, wav_request_flag, wav_match_flag
FROM legacy_trips
