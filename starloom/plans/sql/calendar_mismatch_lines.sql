SELECT Sales_ID, Order_Date, Year, Month
FROM staging_sales
WHERE Order_Date IS NOT NULL
    AND (Year IS NULL OR Year <> year(Order_Date)
        OR Month IS NULL OR Month <> strftime(Order_Date, '%Y-%m'))
