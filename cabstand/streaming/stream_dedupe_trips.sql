SELECT DISTINCT * FROM fhv_trips
