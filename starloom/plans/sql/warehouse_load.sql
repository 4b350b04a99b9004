SELECT 'source_sales' AS table_name, (SELECT count(*) FROM source_sales) AS row_count
UNION ALL
SELECT 'staging_sales' AS table_name, (SELECT count(*) FROM staging_sales) AS row_count
UNION ALL
SELECT 'dim_orders' AS table_name, (SELECT count(*) FROM dim_orders) AS row_count
UNION ALL
SELECT 'dim_items' AS table_name, (SELECT count(*) FROM dim_items) AS row_count
UNION ALL
SELECT 'dim_customers' AS table_name, (SELECT count(*) FROM dim_customers) AS row_count
UNION ALL
SELECT 'dim_address' AS table_name, (SELECT count(*) FROM dim_address) AS row_count
UNION ALL
SELECT 'dim_region' AS table_name, (SELECT count(*) FROM dim_region) AS row_count
UNION ALL
SELECT 'fact_sales' AS table_name, (SELECT count(*) FROM fact_sales) AS row_count
UNION ALL
SELECT 'report_sales' AS table_name, (SELECT count(*) FROM report_sales) AS row_count
