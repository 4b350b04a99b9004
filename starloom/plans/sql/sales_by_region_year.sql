SELECT Region, Year, count(*) AS lines, CAST(sum(Total) AS DECIMAL(22,2)) AS total
FROM report_sales GROUP BY Region, Year
