WITH per_source AS (
    SELECT count(*) AS rows_checked,
           count(*) FILTER (billing_id IS NULL) AS bill_id_missing,
           count(*) FILTER (date IS NULL) AS bill_date_missing,
           count(*) FILTER (year(date) NOT BETWEEN 2000 AND 2009) AS bill_date_outside_calendar
    FROM billing
    UNION ALL BY NAME
    SELECT count(*) AS rows_checked,
           count(*) FILTER (billing_id IS NULL OR product_id IS NULL) AS line_id_missing,
           count(*) FILTER (quantity IS NULL) AS line_quantity_missing
    FROM billing_detail
    UNION ALL BY NAME
    SELECT count(*) AS rows_checked,
           count(*) FILTER (product_id IS NULL OR date IS NULL OR price IS NULL) AS price_incomplete
    FROM prices
    UNION ALL BY NAME
    SELECT count(*) AS rows_checked,
           count(*) FILTER (product_id IS NULL) AS product_id_unreadable,
           count(*) FILTER (liters IS NULL) AS product_liters_unknown
    FROM catalogue
    UNION ALL BY NAME
    SELECT count(*) AS rows_checked,
           count(*) FILTER (customer_id IS NULL) AS customer_id_missing,
           count(*) FILTER (birth_date IS NULL) AS customer_birth_unreadable
    FROM customers
    UNION ALL BY NAME
    SELECT count(*) AS rows_checked,
           count(*) FILTER (employee_id IS NULL) AS employee_id_missing,
           count(*) FILTER (born IS NULL) AS employee_birth_unreadable
    FROM staff
)
SELECT rule, rows_checked, rows_failed
FROM (UNPIVOT per_source ON COLUMNS(* EXCLUDE (rows_checked)) INTO NAME rule VALUE rows_failed)
