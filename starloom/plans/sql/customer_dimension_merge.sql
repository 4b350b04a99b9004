SELECT * FROM prior_customers
UNION ALL
SELECT n.Cust_Id, n.User_Name, n.Gender, {{run_date}}, {{run_date}}, {{run_date}},
    CAST((SELECT coalesce(max(User_Id), 0) FROM prior_customers)
        + row_number() OVER (ORDER BY n.Cust_Id ASC NULLS FIRST, n.User_Name ASC NULLS FIRST,
            n.Gender ASC NULLS FIRST) AS BIGINT)
FROM (SELECT DISTINCT Cust_Id, User_Name, Gender FROM source_sales) n
WHERE NOT EXISTS (
    SELECT 1 FROM prior_customers p
    WHERE p.Cust_Id IS NOT DISTINCT FROM n.Cust_Id
        AND p.User_Name IS NOT DISTINCT FROM n.User_Name
        AND p.Gender IS NOT DISTINCT FROM n.Gender
)
