SELECT DISTINCT bid, dest FROM trips WHERE dest IS NOT NULL
