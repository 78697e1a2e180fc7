SELECT file_name, landing_id, landed_at
FROM (
    SELECT file_name, landing_id, landed_at,
           ROW_NUMBER() OVER (PARTITION BY file_name ORDER BY landed_at, landing_id) AS r
    FROM landed_files
    WHERE file_name IN ('fhvhv_tripdata_2023-01.parquet', 'fhvhv_tripdata_2023-02.parquet',
                        'fhvhv_tripdata_2023-03.parquet', 'fhvhv_tripdata_2023-04.parquet',
                        'fhvhv_tripdata_2023-05.parquet', 'fhvhv_tripdata_2023-06.parquet',
                        'fhvhv_tripdata_2023-07.parquet', 'fhvhv_tripdata_2023-08.parquet',
                        'fhvhv_tripdata_2023-09.parquet', 'fhvhv_tripdata_2023-10.parquet',
                        'fhvhv_tripdata_2023-11.parquet', 'fhvhv_tripdata_2023-12.parquet',
                        'taxi_zone_lookup.csv')
) f
WHERE r = 1
