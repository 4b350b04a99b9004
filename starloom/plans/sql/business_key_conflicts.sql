SELECT 'dim_orders' AS dimension, CAST(Order_Id AS VARCHAR) AS business_id, count(*) AS tuples
FROM (SELECT DISTINCT Order_Id, Ref_Num, Order_Date, Status, Year, Month FROM source_sales)
GROUP BY Order_Id HAVING count(*) > 1
UNION ALL
SELECT 'dim_items', CAST(Item_Id AS VARCHAR), count(*)
FROM (SELECT DISTINCT Item_Id, Item_Name, Category FROM source_sales)
GROUP BY Item_Id HAVING count(*) > 1
UNION ALL
SELECT 'dim_customers', CAST(Cust_Id AS VARCHAR), count(*)
FROM (SELECT DISTINCT Cust_Id, User_Name, Gender FROM source_sales)
GROUP BY Cust_Id HAVING count(*) > 1
