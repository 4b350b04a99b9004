-- The star as common table expressions over the raw order_lines table.
-- {{run_date}} is the load's run date; {{eq}} is the natural-key comparison
-- of the fact build: = by default, IS NOT DISTINCT FROM for the null-safe fact.
source_sales AS (
    SELECT
        order_id AS Order_Id, order_date AS Order_Date, status AS Status,
        item_id AS Item_Id, sku AS Item_Name,
        CAST(qty_ordered - 1 AS INTEGER) AS Qty_Ordered,
        price AS Price, value AS Value, discount_amount AS Discount_Amount,
        total AS Total, category AS Category, cust_id AS Cust_Id, year AS Year,
        month AS Month, ref_num AS Ref_Num, gender AS Gender, age AS Age,
        place_name AS Place_Name, county AS County, city AS City, state AS State,
        zip AS Zip, region AS Region, user_name AS User_Name,
        discount_percent AS Discount_Percent
    FROM order_lines
    WHERE qty_ordered - 1 <> 0
),
staging_sales AS (
    SELECT *, CAST(row_number() OVER (ORDER BY
        Order_Date ASC NULLS FIRST, Order_Id ASC NULLS FIRST, Status ASC NULLS FIRST,
        Item_Id ASC NULLS FIRST, Item_Name ASC NULLS FIRST, Qty_Ordered ASC NULLS FIRST,
        Price ASC NULLS FIRST, Value ASC NULLS FIRST, Discount_Amount ASC NULLS FIRST,
        Total ASC NULLS FIRST, Category ASC NULLS FIRST, Cust_Id ASC NULLS FIRST,
        Year ASC NULLS FIRST, Month ASC NULLS FIRST, Ref_Num ASC NULLS FIRST,
        Gender ASC NULLS FIRST, Age ASC NULLS FIRST, Place_Name ASC NULLS FIRST,
        County ASC NULLS FIRST, City ASC NULLS FIRST, State ASC NULLS FIRST,
        Zip ASC NULLS FIRST, Region ASC NULLS FIRST, User_Name ASC NULLS FIRST,
        Discount_Percent ASC NULLS FIRST) AS BIGINT) AS Sales_ID
    FROM source_sales
),
dim_orders AS (
    SELECT *, {{run_date}} AS LOAD_DATE, {{run_date}} AS TGT_CREATED_DATE,
        {{run_date}} AS TGT_MODIFIED_DATE,
        CAST(row_number() OVER (ORDER BY Order_Date ASC NULLS FIRST,
            Order_Id ASC NULLS FIRST, Ref_Num ASC NULLS FIRST, Status ASC NULLS FIRST,
            Year ASC NULLS FIRST, Month ASC NULLS FIRST) AS BIGINT) AS Purchase_Id
    FROM (SELECT DISTINCT Order_Id, Ref_Num, Order_Date, Status, Year, Month FROM staging_sales)
),
dim_items AS (
    SELECT *, {{run_date}} AS LOAD_DATE, {{run_date}} AS TGT_CREATED_DATE,
        {{run_date}} AS TGT_MODIFIED_DATE,
        CAST(row_number() OVER (ORDER BY Item_Id ASC NULLS FIRST,
            Item_Name ASC NULLS FIRST, Category ASC NULLS FIRST) AS BIGINT) AS Product_Id
    FROM (SELECT DISTINCT Item_Id, Item_Name, Category FROM staging_sales)
),
dim_customers AS (
    SELECT *, {{run_date}} AS LOAD_DATE, {{run_date}} AS TGT_CREATED_DATE,
        {{run_date}} AS TGT_MODIFIED_DATE,
        CAST(row_number() OVER (ORDER BY Cust_Id ASC NULLS FIRST,
            User_Name ASC NULLS FIRST, Gender ASC NULLS FIRST) AS BIGINT) AS User_Id
    FROM (SELECT DISTINCT Cust_Id, User_Name, Gender FROM staging_sales)
),
dim_address AS (
    SELECT *, {{run_date}} AS LOAD_DATE, {{run_date}} AS TGT_CREATED_DATE,
        {{run_date}} AS TGT_MODIFIED_DATE,
        CAST(row_number() OVER (ORDER BY State ASC NULLS FIRST, County ASC NULLS FIRST,
            City ASC NULLS FIRST, Place_Name ASC NULLS FIRST, Zip ASC NULLS FIRST) AS BIGINT) AS Add_Id
    FROM (SELECT DISTINCT State, County, City, Place_Name, Zip FROM staging_sales)
),
dim_region AS (
    SELECT *, {{run_date}} AS LOAD_DATE, {{run_date}} AS TGT_CREATED_DATE,
        {{run_date}} AS TGT_MODIFIED_DATE,
        CAST(row_number() OVER (ORDER BY Region ASC NULLS FIRST) AS BIGINT) AS Region_Id
    FROM (SELECT DISTINCT Region FROM staging_sales)
),
fact_sales AS (
    SELECT s.Sales_ID, o.Purchase_Id, i.Product_Id, c.User_Id, a.Add_Id, r.Region_Id,
        s.Age, s.Discount_Amount, s.Price, s.Qty_Ordered, s.Total, s.Value, s.Discount_Percent
    FROM staging_sales s
    JOIN dim_orders o ON s.Order_Id {{eq}} o.Order_Id AND s.Ref_Num {{eq}} o.Ref_Num
        AND s.Order_Date {{eq}} o.Order_Date AND s.Status {{eq}} o.Status
        AND s.Year {{eq}} o.Year AND s.Month {{eq}} o.Month
    JOIN dim_items i ON s.Item_Id {{eq}} i.Item_Id AND s.Item_Name {{eq}} i.Item_Name
        AND s.Category {{eq}} i.Category
    JOIN dim_customers c ON s.Cust_Id {{eq}} c.Cust_Id AND s.User_Name {{eq}} c.User_Name
        AND s.Gender {{eq}} c.Gender
    JOIN dim_address a ON s.State {{eq}} a.State AND s.County {{eq}} a.County
        AND s.City {{eq}} a.City AND s.Place_Name {{eq}} a.Place_Name AND s.Zip {{eq}} a.Zip
    JOIN dim_region r ON s.Region {{eq}} r.Region
),
report_sales AS (
    SELECT o.Order_Id, o.Ref_Num, o.Order_Date, o.Status, o.Year, o.Month,
        i.Item_Id, i.Item_Name, i.Category, c.Cust_Id, c.User_Name, c.Gender,
        a.State, a.County, a.City, a.Place_Name, a.Zip, r.Region,
        f.Age, f.Discount_Amount, f.Price, f.Qty_Ordered, f.Total, f.Value, f.Discount_Percent
    FROM fact_sales f
    JOIN dim_orders o ON f.Purchase_Id = o.Purchase_Id
    JOIN dim_items i ON f.Product_Id = i.Product_Id
    JOIN dim_customers c ON f.User_Id = c.User_Id
    JOIN dim_address a ON f.Add_Id = a.Add_Id
    JOIN dim_region r ON f.Region_Id = r.Region_Id
)
