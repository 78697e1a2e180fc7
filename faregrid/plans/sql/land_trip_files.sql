SELECT * FROM raw_trip_table
