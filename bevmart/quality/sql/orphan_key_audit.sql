WITH links (link, key, found) AS (
    SELECT 'line_to_bill', billing_id::VARCHAR, billing_id IN (SELECT billing_id FROM billing)
    FROM billing_detail
    UNION ALL
    SELECT 'line_to_product', product_id, product_id IN (SELECT product_id FROM catalogue)
    FROM billing_detail
    UNION ALL
    SELECT 'line_to_price', product_id, product_id IN (SELECT product_id FROM prices)
    FROM billing_detail
    UNION ALL
    SELECT 'bill_to_line', billing_id, billing_id IN (SELECT billing_id FROM billing_detail)
    FROM billing
    UNION ALL
    SELECT 'bill_to_customer', customer_id, customer_id IN (SELECT customer_id FROM customers)
    FROM billing
    UNION ALL
    SELECT 'bill_to_employee', employee_id, employee_id IN (SELECT employee_id FROM employees)
    FROM billing
    UNION ALL
    SELECT 'bill_to_region', region, region IN (SELECT region FROM regions)
    FROM billing
    UNION ALL
    SELECT 'product_to_line', product_id, product_id IN (SELECT product_id FROM billing_detail)
    FROM catalogue
)
SELECT link, count(links.link) AS row_count, count(links.link) - count(key) AS null_keys,
       count(key) FILTER (found IS NOT TRUE) AS orphan_rows,
       count(DISTINCT key) FILTER (found IS NOT TRUE) AS orphan_keys
FROM (VALUES ('line_to_bill'), ('line_to_product'), ('line_to_price'), ('bill_to_line'),
             ('bill_to_customer'), ('bill_to_employee'), ('bill_to_region'), ('product_to_line')
     ) AS all_links (link)
LEFT JOIN links USING (link)
GROUP BY link
