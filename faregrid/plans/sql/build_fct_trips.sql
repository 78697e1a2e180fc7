SELECT * FROM fct_trips
