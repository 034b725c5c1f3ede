SELECT * FROM green_trips WHERE trip_distance = 515.89::DOUBLE
