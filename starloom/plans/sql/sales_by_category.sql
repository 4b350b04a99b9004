SELECT Category, count(*) AS lines, count(DISTINCT Order_Id) AS orders,
    CAST(sum(Qty_Ordered) AS BIGINT) AS qty, CAST(sum(Total) AS DECIMAL(22,2)) AS total
FROM report_sales GROUP BY Category
