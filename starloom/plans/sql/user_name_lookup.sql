SELECT Order_Id, count(*) AS lines
FROM source_sales WHERE User_Name = 'qwholesale_bulk'
GROUP BY Order_Id
