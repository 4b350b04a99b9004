SELECT
    count(*) FILTER (WHERE Order_Id IS NULL) AS Order_Id,
    count(*) FILTER (WHERE Order_Date IS NULL) AS Order_Date,
    count(*) FILTER (WHERE Status IS NULL) AS Status,
    count(*) FILTER (WHERE Item_Id IS NULL) AS Item_Id,
    count(*) FILTER (WHERE Item_Name IS NULL) AS Item_Name,
    count(*) FILTER (WHERE Qty_Ordered IS NULL) AS Qty_Ordered,
    count(*) FILTER (WHERE Price IS NULL) AS Price,
    count(*) FILTER (WHERE Value IS NULL) AS Value,
    count(*) FILTER (WHERE Discount_Amount IS NULL) AS Discount_Amount,
    count(*) FILTER (WHERE Total IS NULL) AS Total,
    count(*) FILTER (WHERE Category IS NULL) AS Category,
    count(*) FILTER (WHERE Cust_Id IS NULL) AS Cust_Id,
    count(*) FILTER (WHERE Year IS NULL) AS Year,
    count(*) FILTER (WHERE Month IS NULL) AS Month,
    count(*) FILTER (WHERE Ref_Num IS NULL) AS Ref_Num,
    count(*) FILTER (WHERE Gender IS NULL) AS Gender,
    count(*) FILTER (WHERE Age IS NULL) AS Age,
    count(*) FILTER (WHERE Place_Name IS NULL) AS Place_Name,
    count(*) FILTER (WHERE County IS NULL) AS County,
    count(*) FILTER (WHERE City IS NULL) AS City,
    count(*) FILTER (WHERE State IS NULL) AS State,
    count(*) FILTER (WHERE Zip IS NULL) AS Zip,
    count(*) FILTER (WHERE Region IS NULL) AS Region,
    count(*) FILTER (WHERE User_Name IS NULL) AS User_Name,
    count(*) FILTER (WHERE Discount_Percent IS NULL) AS Discount_Percent
FROM source_sales
