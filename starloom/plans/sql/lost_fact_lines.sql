SELECT Sales_ID,
    (Order_Id IS NULL OR Ref_Num IS NULL OR Order_Date IS NULL OR Status IS NULL
        OR Year IS NULL OR Month IS NULL) AS lost_orders,
    (Item_Id IS NULL OR Item_Name IS NULL OR Category IS NULL) AS lost_items,
    (Cust_Id IS NULL OR User_Name IS NULL OR Gender IS NULL) AS lost_customers,
    (State IS NULL OR County IS NULL OR City IS NULL OR Place_Name IS NULL OR Zip IS NULL) AS lost_address,
    (Region IS NULL) AS lost_region
FROM staging_sales
WHERE Order_Id IS NULL OR Ref_Num IS NULL OR Order_Date IS NULL OR Status IS NULL
    OR Year IS NULL OR Month IS NULL OR Item_Id IS NULL OR Item_Name IS NULL
    OR Category IS NULL OR Cust_Id IS NULL OR User_Name IS NULL OR Gender IS NULL
    OR State IS NULL OR County IS NULL OR City IS NULL OR Place_Name IS NULL
    OR Zip IS NULL OR Region IS NULL
