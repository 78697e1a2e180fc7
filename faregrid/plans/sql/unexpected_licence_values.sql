SELECT hvfhs_license_num, COUNT(*) AS trips
FROM raw_trip_table
WHERE hvfhs_license_num IS NOT NULL AND hvfhs_license_num NOT IN ('HV0003', 'HV0005')
GROUP BY hvfhs_license_num
