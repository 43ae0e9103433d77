SELECT * FROM roster
