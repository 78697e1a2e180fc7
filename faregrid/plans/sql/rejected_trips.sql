SELECT hvfhs_license_num, dispatching_base_num, originating_base_num, request_datetime, on_scene_datetime, pickup_datetime, dropoff_datetime, pulocationid, dolocationid, trip_miles, trip_time, base_passenger_fare, tolls, bcf, sales_tax, congestion_surcharge, airport_fee, tips, driver_pay, shared_request_flag, shared_match_flag, access_a_ride_flag, wav_request_flag, wav_match_flag,
       CASE WHEN pickup_datetime IS NULL THEN 'missing_pickup_time'
            WHEN dropoff_datetime IS NULL THEN 'missing_dropoff_time'
            WHEN trip_miles IS NULL OR trip_miles <= 0 THEN 'bad_distance'
            ELSE 'bad_fare' END AS reason
FROM raw_trip_table
WHERE NOT COALESCE(pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
                   AND trip_miles > 0 AND base_passenger_fare > 0, FALSE)
