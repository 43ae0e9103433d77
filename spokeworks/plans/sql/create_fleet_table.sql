SELECT DISTINCT bid FROM bikes WHERE length(bid) <= 255
