SELECT * FROM vehicle_means
