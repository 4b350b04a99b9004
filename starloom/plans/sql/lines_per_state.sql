SELECT State, count(State) AS state_count,
    CAST(row_number() OVER (ORDER BY State ASC NULLS FIRST) AS INTEGER) AS position
FROM source_sales GROUP BY State
