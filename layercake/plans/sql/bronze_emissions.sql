SELECT * FROM bronze_emissions
