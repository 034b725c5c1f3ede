SELECT DISTINCT pulocationid FROM yellow_trips
