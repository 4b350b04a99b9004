SELECT * FROM staging_sales
