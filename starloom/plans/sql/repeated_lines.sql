SELECT Order_Id, Order_Date, Status, Item_Id, Item_Name, Qty_Ordered, Price, Value, Discount_Amount, Total, Category, Cust_Id, Year, Month, Ref_Num, Gender, Age, Place_Name, County, City, State, Zip, Region, User_Name, Discount_Percent, count(*) AS copies
FROM source_sales
GROUP BY ALL
HAVING count(*) > 1
