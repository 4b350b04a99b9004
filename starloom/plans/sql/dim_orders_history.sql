, exports AS (
    SELECT DISTINCT order_id, ref_num, order_date, status, year, month, exported_at FROM order_snapshots
), opened AS (
    SELECT *, row_number() OVER w = 1 OR row(ref_num, order_date, status, year, month)
        IS DISTINCT FROM lag(row(ref_num, order_date, status, year, month)) OVER w AS opens
    FROM exports WINDOW w AS (PARTITION BY order_id ORDER BY exported_at)
), versions AS (
    SELECT *, lead(exported_at) OVER (PARTITION BY order_id ORDER BY exported_at) AS until FROM opened WHERE opens
)
SELECT order_id AS Order_Id, ref_num AS Ref_Num, order_date AS Order_Date, status AS Status, year AS Year, month AS Month,
    exported_at AT TIME ZONE 'UTC' AS Valid_From, until AT TIME ZONE 'UTC' AS Valid_To, until IS NULL AS Is_Current,
    {{run_date}} AS LOAD_DATE, {{run_date}} AS TGT_CREATED_DATE, {{run_date}} AS TGT_MODIFIED_DATE,
    row_number() OVER (ORDER BY order_date NULLS FIRST, order_id, exported_at) AS Purchase_Id
FROM versions
