SELECT * FROM report_sales
