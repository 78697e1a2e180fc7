SELECT quantile_cont(trip_miles, 0.05) AS p05_trip_miles, COUNT(trip_miles) AS trips
FROM fct_trips
