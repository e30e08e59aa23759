SELECT source, id, count(*) AS row_count, count(DISTINCT rest) AS variants
FROM (
    SELECT 'billing' AS source, billing_id AS id,
           [region, branch_id::VARCHAR, date::VARCHAR, customer_id::VARCHAR,
            employee_id::VARCHAR] AS rest
    FROM billing
    UNION ALL
    SELECT 'employees', employee_id,
           [full_name, category, employment_date, birth_date, education_level, gender]
    FROM employees
    UNION ALL
    SELECT 'products', product_id, [detail, package] FROM numbered_products
    UNION ALL
    SELECT 'customers', customer_id,
           [full_name, birth_date, location_id, company, email, customer_type]
    FROM feed_rows
)
WHERE id IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
