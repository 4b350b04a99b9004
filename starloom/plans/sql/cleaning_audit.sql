-- standalone
SELECT count(*) AS raw_rows,
    count(*) FILTER (WHERE qty_ordered = 1) AS removed_zero,
    count(*) FILTER (WHERE qty_ordered IS NULL) AS removed_null,
    count(*) FILTER (WHERE qty_ordered < 1) AS kept_negative,
    count(*) FILTER (WHERE qty_ordered IS NOT NULL AND qty_ordered <> 1) AS kept_rows
FROM order_lines
