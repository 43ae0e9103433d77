SELECT uid, uname, count(seq) AS trip_rows, count(DISTINCT bid) AS bikes_used
FROM registrations LEFT JOIN trip_records USING (uid) WHERE contains(uname, 'O''') GROUP BY ALL
