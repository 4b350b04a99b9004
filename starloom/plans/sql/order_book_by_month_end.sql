, ends AS (
    SELECT unnest(generate_series(date_trunc('month', min(exported_at AT TIME ZONE 'UTC')), max(exported_at AT TIME ZONE 'UTC'), INTERVAL 1 MONTH)) AS m
    FROM order_snapshots
), standing AS (
    SELECT m, order_id, arg_max(row(status), exported_at) AS s
    FROM ends JOIN order_snapshots ON exported_at AT TIME ZONE 'UTC' < m + INTERVAL 1 MONTH GROUP BY m, order_id
), sales AS (SELECT Order_Id, sum(Total) AS total FROM source_sales GROUP BY Order_Id)
SELECT strftime(m, '%Y-%m') AS as_of_month, s[1] AS Status, count(*) AS orders, CAST(sum(total) AS DECIMAL(22,2)) AS total
FROM standing LEFT JOIN sales ON sales.Order_Id = standing.order_id GROUP BY m, s[1]
