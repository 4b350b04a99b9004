, active AS (
    SELECT DISTINCT Cust_Id, date_trunc('month', Order_Date) AS m
    FROM source_sales WHERE Cust_Id IS NOT NULL AND Order_Date IS NOT NULL
), firsts AS (SELECT Cust_Id, min(m) AS cohort FROM active GROUP BY Cust_Id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY cohort)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, CAST(date_diff('month', cohort, m) AS INT) AS months_since,
    count(*) AS customers, any_value(cohort_size) AS cohort_size, count(*) / any_value(cohort_size) AS retention
FROM active JOIN firsts USING (Cust_Id) JOIN sizes USING (cohort) GROUP BY cohort, m
