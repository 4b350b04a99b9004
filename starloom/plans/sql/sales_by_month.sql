SELECT Month, count(*) AS lines, CAST(sum(Qty_Ordered) AS BIGINT) AS qty,
    CAST(sum(Discount_Amount) AS DECIMAL(22,2)) AS discount,
    CAST(sum(Total) AS DECIMAL(22,2)) AS total
FROM report_sales GROUP BY Month
