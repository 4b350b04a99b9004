SELECT *, rows = expected_rows AS ok FROM (
SELECT 'staging_sales' AS table_name, (SELECT count(*) FROM staging_sales) AS rows, (SELECT count(*) FROM source_sales) AS expected_rows
UNION ALL
SELECT 'dim_orders' AS table_name, (SELECT count(*) FROM dim_orders) AS rows, (SELECT count(*) FROM (SELECT DISTINCT Order_Id, Ref_Num, Order_Date, Status, Year, Month FROM source_sales)) AS expected_rows
UNION ALL
SELECT 'dim_items' AS table_name, (SELECT count(*) FROM dim_items) AS rows, (SELECT count(*) FROM (SELECT DISTINCT Item_Id, Item_Name, Category FROM source_sales)) AS expected_rows
UNION ALL
SELECT 'dim_customers' AS table_name, (SELECT count(*) FROM dim_customers) AS rows, (SELECT count(*) FROM (SELECT DISTINCT Cust_Id, User_Name, Gender FROM source_sales)) AS expected_rows
UNION ALL
SELECT 'dim_address' AS table_name, (SELECT count(*) FROM dim_address) AS rows, (SELECT count(*) FROM (SELECT DISTINCT State, County, City, Place_Name, Zip FROM source_sales)) AS expected_rows
UNION ALL
SELECT 'dim_region' AS table_name, (SELECT count(*) FROM dim_region) AS rows, (SELECT count(*) FROM (SELECT DISTINCT Region FROM source_sales)) AS expected_rows
UNION ALL
SELECT 'fact_sales' AS table_name, (SELECT count(*) FROM fact_sales) AS rows, (SELECT count(*) FROM source_sales WHERE Order_Id IS NOT NULL AND Ref_Num IS NOT NULL AND Order_Date IS NOT NULL AND Status IS NOT NULL AND Year IS NOT NULL AND Month IS NOT NULL AND Item_Id IS NOT NULL AND Item_Name IS NOT NULL AND Category IS NOT NULL AND Cust_Id IS NOT NULL AND User_Name IS NOT NULL AND Gender IS NOT NULL AND State IS NOT NULL AND County IS NOT NULL AND City IS NOT NULL AND Place_Name IS NOT NULL AND Zip IS NOT NULL AND Region IS NOT NULL) AS expected_rows
UNION ALL
SELECT 'report_sales' AS table_name, (SELECT count(*) FROM report_sales) AS rows, (SELECT count(*) FROM source_sales WHERE Order_Id IS NOT NULL AND Ref_Num IS NOT NULL AND Order_Date IS NOT NULL AND Status IS NOT NULL AND Year IS NOT NULL AND Month IS NOT NULL AND Item_Id IS NOT NULL AND Item_Name IS NOT NULL AND Category IS NOT NULL AND Cust_Id IS NOT NULL AND User_Name IS NOT NULL AND Gender IS NOT NULL AND State IS NOT NULL AND County IS NOT NULL AND City IS NOT NULL AND Place_Name IS NOT NULL AND Zip IS NOT NULL AND Region IS NOT NULL) AS expected_rows
)
