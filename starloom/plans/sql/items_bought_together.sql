, baskets AS (
    SELECT DISTINCT Order_Id, Item_Id FROM source_sales WHERE Order_Id IS NOT NULL AND Item_Id IS NOT NULL
), items AS (SELECT Item_Id, count(*) AS n FROM baskets GROUP BY Item_Id),
pairs AS (
    SELECT x.Item_Id AS item_a, y.Item_Id AS item_b, count(*) AS orders
    FROM baskets x JOIN baskets y ON x.Order_Id = y.Order_Id AND x.Item_Id < y.Item_Id GROUP BY ALL
)
SELECT item_a, item_b, orders, orders / a.n AS confidence_ab, orders / b.n AS confidence_ba,
    orders * (SELECT count(DISTINCT Order_Id) FROM baskets) / (a.n * b.n) AS lift
FROM pairs JOIN items a ON a.Item_Id = item_a JOIN items b ON b.Item_Id = item_b
