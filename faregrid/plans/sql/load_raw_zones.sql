SELECT locationid, borough, zone, service_zone FROM raw_zones
