SELECT CAST(coalesce(sum(greatest(s - r, 0)), 0) AS BIGINT) AS only_source,
    CAST(coalesce(sum(greatest(r - s, 0)), 0) AS BIGINT) AS only_report,
    coalesce(sum(greatest(s - r, 0)), 0) = 0 AND coalesce(sum(greatest(r - s, 0)), 0) = 0 AS ok
FROM (
    SELECT Order_Id, Ref_Num, Order_Date, Status, Year, Month, Item_Id, Item_Name, Category, Cust_Id, User_Name, Gender, State, County, City, Place_Name, Zip, Region, Age, Discount_Amount, Price, Qty_Ordered, Total, Value, Discount_Percent, count(*) FILTER (WHERE side = 's') AS s, count(*) FILTER (WHERE side = 'r') AS r
    FROM (
        SELECT Order_Id, Ref_Num, Order_Date, Status, Year, Month, Item_Id, Item_Name, Category, Cust_Id, User_Name, Gender, State, County, City, Place_Name, Zip, Region, Age, Discount_Amount, Price, Qty_Ordered, Total, Value, Discount_Percent, 's' AS side FROM source_sales WHERE Order_Id IS NOT NULL AND Ref_Num IS NOT NULL AND Order_Date IS NOT NULL AND Status IS NOT NULL AND Year IS NOT NULL AND Month IS NOT NULL AND Item_Id IS NOT NULL AND Item_Name IS NOT NULL AND Category IS NOT NULL AND Cust_Id IS NOT NULL AND User_Name IS NOT NULL AND Gender IS NOT NULL AND State IS NOT NULL AND County IS NOT NULL AND City IS NOT NULL AND Place_Name IS NOT NULL AND Zip IS NOT NULL AND Region IS NOT NULL
        UNION ALL
        SELECT Order_Id, Ref_Num, Order_Date, Status, Year, Month, Item_Id, Item_Name, Category, Cust_Id, User_Name, Gender, State, County, City, Place_Name, Zip, Region, Age, Discount_Amount, Price, Qty_Ordered, Total, Value, Discount_Percent, 'r' AS side FROM report_sales
    )
    GROUP BY ALL
)
