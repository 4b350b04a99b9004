SELECT DISTINCT State FROM source_sales
