SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, Item_Id ASC) AS INTEGER) AS rank,
    Item_Id, revenue, lines
FROM (SELECT Item_Id, CAST(sum(Total) AS DECIMAL(22,2)) AS revenue, count(*) AS lines
      FROM report_sales GROUP BY Item_Id)
) WHERE rank <= 10
