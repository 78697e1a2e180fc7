WITH months AS (
    SELECT CAST(m AS DATE) AS month,
           'fhvhv_tripdata_' || strftime(m, '%Y-%m') || '.parquet' AS file_name
    FROM (SELECT UNNEST(generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2023-12-01', INTERVAL 1 MONTH)) AS m)
)
SELECT month, file_name
FROM months
WHERE file_name NOT IN (SELECT file_name FROM landed_files)
