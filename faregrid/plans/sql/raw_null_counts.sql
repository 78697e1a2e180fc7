SELECT 'hvfhs_license_num' AS column_name, COUNT(*) FILTER (WHERE hvfhs_license_num IS NULL) AS null_count, COUNT(*) AS rows FROM raw_trip_table
UNION ALL SELECT 'dispatching_base_num' AS column_name, COUNT(*) FILTER (WHERE dispatching_base_num IS NULL) AS null_count, COUNT(*) AS rows FROM raw_trip_table
UNION ALL SELECT 'originating_base_num' AS column_name, COUNT(*) FILTER (WHERE originating_base_num IS NULL) AS null_count, COUNT(*) AS rows FROM raw_trip_table
UNION ALL SELECT 'request_datetime' AS column_name, COUNT(*) FILTER (WHERE request_datetime IS NULL) AS null_count, COUNT(*) AS rows FROM raw_trip_table
UNION ALL SELECT 'on_scene_datetime' AS column_name, COUNT(*) FILTER (WHERE on_scene_datetime IS NULL) AS null_count, COUNT(*) AS rows FROM raw_trip_table
UNION ALL SELECT 'pickup_datetime' AS column_name, COUNT(*) FILTER (WHERE pickup_datetime IS NULL) AS null_count, COUNT(*) AS rows FROM raw_trip_table
UNION ALL SELECT 'dropoff_datetime' AS column_name, COUNT(*) FILTER (WHERE dropoff_datetime IS NULL) AS null_count, COUNT(*) AS rows FROM raw_trip_table
UNION ALL SELECT 'pulocationid' AS column_name, COUNT(*) FILTER (WHERE pulocationid IS NULL) AS null_count, COUNT(*) AS rows FROM raw_trip_table
UNION ALL SELECT 'dolocationid' AS column_name, COUNT(*) FILTER (WHERE dolocationid IS NULL) AS null_count, COUNT(*) AS rows FROM raw_trip_table
UNION ALL SELECT 'trip_miles' AS column_name, COUNT(*) FILTER (WHERE trip_miles IS NULL) AS null_count, COUNT(*) AS rows FROM raw_trip_table
UNION ALL SELECT 'trip_time' AS column_name, COUNT(*) FILTER (WHERE trip_time IS NULL) AS null_count, COUNT(*) AS rows FROM raw_trip_table
UNION ALL SELECT 'base_passenger_fare' AS column_name, COUNT(*) FILTER (WHERE base_passenger_fare IS NULL) AS null_count, COUNT(*) AS rows FROM raw_trip_table
UNION ALL SELECT 'tolls' AS column_name, COUNT(*) FILTER (WHERE tolls IS NULL) AS null_count, COUNT(*) AS rows FROM raw_trip_table
UNION ALL SELECT 'bcf' AS column_name, COUNT(*) FILTER (WHERE bcf IS NULL) AS null_count, COUNT(*) AS rows FROM raw_trip_table
UNION ALL SELECT 'sales_tax' AS column_name, COUNT(*) FILTER (WHERE sales_tax IS NULL) AS null_count, COUNT(*) AS rows FROM raw_trip_table
UNION ALL SELECT 'congestion_surcharge' AS column_name, COUNT(*) FILTER (WHERE congestion_surcharge IS NULL) AS null_count, COUNT(*) AS rows FROM raw_trip_table
UNION ALL SELECT 'airport_fee' AS column_name, COUNT(*) FILTER (WHERE airport_fee IS NULL) AS null_count, COUNT(*) AS rows FROM raw_trip_table
UNION ALL SELECT 'tips' AS column_name, COUNT(*) FILTER (WHERE tips IS NULL) AS null_count, COUNT(*) AS rows FROM raw_trip_table
UNION ALL SELECT 'driver_pay' AS column_name, COUNT(*) FILTER (WHERE driver_pay IS NULL) AS null_count, COUNT(*) AS rows FROM raw_trip_table
UNION ALL SELECT 'shared_request_flag' AS column_name, COUNT(*) FILTER (WHERE shared_request_flag IS NULL) AS null_count, COUNT(*) AS rows FROM raw_trip_table
UNION ALL SELECT 'shared_match_flag' AS column_name, COUNT(*) FILTER (WHERE shared_match_flag IS NULL) AS null_count, COUNT(*) AS rows FROM raw_trip_table
UNION ALL SELECT 'access_a_ride_flag' AS column_name, COUNT(*) FILTER (WHERE access_a_ride_flag IS NULL) AS null_count, COUNT(*) AS rows FROM raw_trip_table
UNION ALL SELECT 'wav_request_flag' AS column_name, COUNT(*) FILTER (WHERE wav_request_flag IS NULL) AS null_count, COUNT(*) AS rows FROM raw_trip_table
UNION ALL SELECT 'wav_match_flag' AS column_name, COUNT(*) FILTER (WHERE wav_match_flag IS NULL) AS null_count, COUNT(*) AS rows FROM raw_trip_table
