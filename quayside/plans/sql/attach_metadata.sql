SELECT * FROM arrivals
