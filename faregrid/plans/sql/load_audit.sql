SELECT 'raw_trips' AS source, COUNT(*) AS rows_loaded FROM raw_trips
UNION ALL SELECT 'legacy_trips', COUNT(*) FROM legacy_trips
UNION ALL SELECT 'raw_zones', COUNT(*) FROM raw_zones
