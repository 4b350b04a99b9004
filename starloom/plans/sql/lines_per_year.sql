SELECT Year, count(Year) AS year_count,
    CAST(row_number() OVER (ORDER BY Year ASC NULLS FIRST) AS INTEGER) AS position
FROM source_sales GROUP BY Year
