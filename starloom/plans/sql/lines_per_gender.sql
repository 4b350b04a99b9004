SELECT Gender, count(*) AS lines FROM source_sales GROUP BY Gender
