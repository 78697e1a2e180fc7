SELECT 'raw' AS stage, (SELECT COUNT(*) FROM raw_trip_table) AS rows
UNION ALL SELECT 'staged', (SELECT COUNT(*) FROM stg_trips)
UNION ALL SELECT 'joined', (SELECT COUNT(*) FROM joined_trips)
UNION ALL SELECT 'fact', (SELECT COUNT(*) FROM fct_trips)
