SELECT * FROM stg_zones
