SELECT charge, count(*) AS trips, min(minutes) AS shortest, max(minutes) AS longest FROM trips GROUP BY charge
