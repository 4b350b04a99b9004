SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, Cust_Id ASC) AS INTEGER) AS rank,
    Cust_Id, revenue, orders
FROM (SELECT Cust_Id, CAST(sum(Total) AS DECIMAL(22,2)) AS revenue, count(DISTINCT Order_Id) AS orders
      FROM report_sales GROUP BY Cust_Id)
) WHERE rank <= 10
