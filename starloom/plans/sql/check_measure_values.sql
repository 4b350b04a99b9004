SELECT *, differing = 0 AS ok FROM (
SELECT 'Age' AS measure, count(*) AS compared,
    count(*) FILTER (WHERE s.Age IS DISTINCT FROM f.Age) AS differing
FROM staging_sales s JOIN fact_sales f ON s.Sales_ID = f.Sales_ID
UNION ALL
SELECT 'Discount_Amount' AS measure, count(*) AS compared,
    count(*) FILTER (WHERE s.Discount_Amount IS DISTINCT FROM f.Discount_Amount) AS differing
FROM staging_sales s JOIN fact_sales f ON s.Sales_ID = f.Sales_ID
UNION ALL
SELECT 'Price' AS measure, count(*) AS compared,
    count(*) FILTER (WHERE s.Price IS DISTINCT FROM f.Price) AS differing
FROM staging_sales s JOIN fact_sales f ON s.Sales_ID = f.Sales_ID
UNION ALL
SELECT 'Qty_Ordered' AS measure, count(*) AS compared,
    count(*) FILTER (WHERE s.Qty_Ordered IS DISTINCT FROM f.Qty_Ordered) AS differing
FROM staging_sales s JOIN fact_sales f ON s.Sales_ID = f.Sales_ID
UNION ALL
SELECT 'Total' AS measure, count(*) AS compared,
    count(*) FILTER (WHERE s.Total IS DISTINCT FROM f.Total) AS differing
FROM staging_sales s JOIN fact_sales f ON s.Sales_ID = f.Sales_ID
UNION ALL
SELECT 'Value' AS measure, count(*) AS compared,
    count(*) FILTER (WHERE s.Value IS DISTINCT FROM f.Value) AS differing
FROM staging_sales s JOIN fact_sales f ON s.Sales_ID = f.Sales_ID
UNION ALL
SELECT 'Discount_Percent' AS measure, count(*) AS compared,
    count(*) FILTER (WHERE s.Discount_Percent IS DISTINCT FROM f.Discount_Percent) AS differing
FROM staging_sales s JOIN fact_sales f ON s.Sales_ID = f.Sales_ID
)
