SELECT *, coalesce(distinct_keys = rows AND (rows = 0 OR (min_key = 1 AND max_key = rows)), false) AS ok
FROM (
SELECT 'staging_sales' AS table_name, count(*) AS rows, count(DISTINCT Sales_ID) AS distinct_keys,
    CAST(min(Sales_ID) AS BIGINT) AS min_key, CAST(max(Sales_ID) AS BIGINT) AS max_key
FROM staging_sales
UNION ALL
SELECT 'dim_orders' AS table_name, count(*) AS rows, count(DISTINCT Purchase_Id) AS distinct_keys,
    CAST(min(Purchase_Id) AS BIGINT) AS min_key, CAST(max(Purchase_Id) AS BIGINT) AS max_key
FROM dim_orders
UNION ALL
SELECT 'dim_items' AS table_name, count(*) AS rows, count(DISTINCT Product_Id) AS distinct_keys,
    CAST(min(Product_Id) AS BIGINT) AS min_key, CAST(max(Product_Id) AS BIGINT) AS max_key
FROM dim_items
UNION ALL
SELECT 'dim_customers' AS table_name, count(*) AS rows, count(DISTINCT User_Id) AS distinct_keys,
    CAST(min(User_Id) AS BIGINT) AS min_key, CAST(max(User_Id) AS BIGINT) AS max_key
FROM dim_customers
UNION ALL
SELECT 'dim_address' AS table_name, count(*) AS rows, count(DISTINCT Add_Id) AS distinct_keys,
    CAST(min(Add_Id) AS BIGINT) AS min_key, CAST(max(Add_Id) AS BIGINT) AS max_key
FROM dim_address
UNION ALL
SELECT 'dim_region' AS table_name, count(*) AS rows, count(DISTINCT Region_Id) AS distinct_keys,
    CAST(min(Region_Id) AS BIGINT) AS min_key, CAST(max(Region_Id) AS BIGINT) AS max_key
FROM dim_region
)
