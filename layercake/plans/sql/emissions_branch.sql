SELECT * FROM silver_emissions
