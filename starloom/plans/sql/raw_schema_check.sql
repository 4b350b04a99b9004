-- standalone
SELECT coalesce(e.column_name, p.column_name) AS column_name,
    e.column_name IS NOT NULL AS expected, p.column_name IS NOT NULL AS present,
    (e.column_name IS NOT NULL AND p.column_name IS NOT NULL) AS ok
FROM (VALUES ('order_id'), ('order_date'), ('status'), ('item_id'), ('sku'), ('qty_ordered'), ('price'), ('value'), ('discount_amount'), ('total'), ('category'), ('payment_method'), ('bi_st'), ('cust_id'), ('year'), ('month'), ('ref_num'), ('name_prefix'), ('first_name'), ('middle_initial'), ('last_name'), ('gender'), ('age'), ('full_name'), ('e_mail'), ('customer_since'), ('ssn'), ('phone_no'), ('place_name'), ('county'), ('city'), ('state'), ('zip'), ('region'), ('user_name'), ('discount_percent')) AS e(column_name)
FULL OUTER JOIN (SELECT column_name FROM (DESCRIBE order_lines)) p
    ON lower(e.column_name) = lower(p.column_name)
