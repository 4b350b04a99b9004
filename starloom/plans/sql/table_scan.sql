-- standalone
SELECT * FROM order_lines
