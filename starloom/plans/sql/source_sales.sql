SELECT * FROM source_sales
