SELECT CAST(row_number() OVER (ORDER BY Total DESC NULLS LAST, Item_Name ASC NULLS LAST,
        Qty_Ordered ASC NULLS LAST, Category ASC NULLS LAST) AS INTEGER) AS rank,
    Item_Name, Qty_Ordered, Category, Total
FROM source_sales
ORDER BY Total DESC NULLS LAST, Item_Name ASC NULLS LAST, Qty_Ordered ASC NULLS LAST,
    Category ASC NULLS LAST
LIMIT 10
