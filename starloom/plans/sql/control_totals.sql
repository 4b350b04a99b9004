SELECT CAST(sum(Total) AS DECIMAL(22,2)) AS sum_total,
    CAST(sum(Discount_Amount) AS DECIMAL(22,2)) AS sum_discount_amount,
    CAST(sum(Qty_Ordered) AS BIGINT) AS sum_qty_ordered
FROM source_sales
