-- Terms shared by the SQL definitions of the jobs.
WITH numbered_products AS NOT MATERIALIZED (
    SELECT TRY_CAST(regexp_extract(product_id, '^[\pZ\t-\r\x85]*([+-]?\d+)[\pZ\t-\r\x85]*$', 1)
                    AS BIGINT) AS product_id,
           detail, package
    FROM products
),
catalogue AS NOT MATERIALIZED (
    SELECT product_id,
           regexp_replace(detail, '[\pZ\t-\r\x85]+$', '') AS detail,
           CASE WHEN package LIKE '%can%' THEN 'Can'
                WHEN package IS NOT NULL THEN 'Bottle' END AS package,
           CASE WHEN regexp_full_match(split_part(package, ' ', 1), '\d+(\.\d+)?')
                THEN TRY_CAST(split_part(package, ' ', 1) AS DECIMAL(24, 9))
                     * CASE split_part(package, ' ', 2) WHEN 'Liter' THEN 1.0
                                                        WHEN 'cm3' THEN 0.001 END
           END AS liters
    FROM numbered_products
),
feed_rows AS NOT MATERIALIZED (
    SELECT customer_id, full_name, birth_date, location_id, company, NULL::VARCHAR AS email,
           'Wholesale' AS customer_type
    FROM customer_wholesale
    UNION ALL
    SELECT customer_id, full_name, birth_date, location_id, NULL, email, 'Retail'
    FROM customer_retail
),
customers AS NOT MATERIALIZED (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(birth_date, '\d\d?/\d\d?/\d{4}') AND birth_date NOT LIKE '%0000'
             THEN try_strptime(birth_date, '%d/%m/%Y')::DATE END AS birth_date)
    FROM feed_rows
),
birth_readings AS NOT MATERIALIZED (
    SELECT customer_type, customer_id, birth_date,
           regexp_replace(birth_date, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS written,
           CASE WHEN regexp_full_match(written, '\d\d?[/.-]\d\d?[/.-]\d{4}|\d{4}-\d\d?-\d\d?')
                     AND written NOT LIKE '%0000%'
                THEN CASE WHEN regexp_matches(written, '^\d{4}')
                          THEN try_strptime(written, '%Y-%m-%d')
                          ELSE try_strptime(written, ['%d/%m/%Y', '%d-%m-%Y', '%d.%m.%Y',
                                                      '%m/%d/%Y']) END::DATE END AS day,
           CASE WHEN written = birth_date AND try_strptime(written, '%d/%m/%Y') IS NOT NULL
                THEN day END AS as_written,
           CASE WHEN as_written IS NULL THEN nullif(day, '1900-01-01') END AS repaired_date,
           CASE WHEN day = '1900-01-01' THEN 'placeholder'
                WHEN as_written IS NOT NULL OR coalesce(written, '') = '' THEN NULL
                WHEN day IS NULL THEN 'unreadable'
                WHEN regexp_matches(written, '^\d{4}') THEN 'year_first'
                WHEN written NOT LIKE '%/%' THEN 'other_separator'
                WHEN try_strptime(written, '%d/%m/%Y') IS NULL THEN 'month_first'
                ELSE 'padded' END AS finding
    FROM feed_rows
),
staff AS NOT MATERIALIZED (
    SELECT *,
           CASE WHEN regexp_full_match(birth_date, '\d{4}-\d\d?-\d\d?') AND birth_date > '0001'
                THEN try_strptime(birth_date, '%Y-%m-%d')::DATE END AS born,
           CASE WHEN regexp_full_match(employment_date, '\d{4}-\d\d?-\d\d?')
                     AND employment_date > '0001'
                THEN try_strptime(employment_date, '%Y-%m-%d')::DATE END AS hired,
           (2009 - year(born))::INT AS age
    FROM employees
),
bill_lines AS NOT MATERIALIZED (
    SELECT * FROM billing LEFT JOIN billing_detail USING (billing_id)
),
billed AS NOT MATERIALIZED (
    SELECT * FROM billing JOIN billing_detail USING (billing_id)
),
sales AS NOT MATERIALIZED (
    SELECT *, liters * quantity AS liters_sold
    FROM (SELECT * REPLACE (coalesce(product_id, -1) AS product_id) FROM bill_lines)
    JOIN catalogue USING (product_id)
),
customer_sales AS NOT MATERIALIZED (
    SELECT *,
           coalesce(year(date) - year(birth_date)
                    - (strftime(date, '%m%d') < strftime(birth_date, '%m%d'))::INT, 0)::INT AS age
    FROM sales JOIN customers USING (customer_id)
),
at_every_price AS NOT MATERIALIZED (
    SELECT billed.*, prices.date AS date_price, price, quantity * price AS revenue
    FROM billed JOIN prices USING (product_id)
),
dated_prices AS NOT MATERIALIZED (
    SELECT product_id, date AS date_price, max(price) AS price
    FROM prices
    WHERE product_id IS NOT NULL AND date IS NOT NULL AND price IS NOT NULL
    GROUP BY ALL
),
at_price_in_force AS NOT MATERIALIZED (
    SELECT billed.*, date_price, price, quantity * price AS revenue
    FROM billed
    LEFT JOIN (
        SELECT product_id, date, max(date_price) AS date_price, arg_max(price, date_price) AS price
        FROM billed JOIN dated_prices USING (product_id)
        WHERE date_price <= date
        GROUP BY ALL
    ) USING (product_id, date)
),
priced AS NOT MATERIALIZED (
    SELECT * FROM at_price_in_force WHERE price IS NOT NULL
),
latest_changes AS NOT MATERIALIZED (
    SELECT * FROM billing_changes
    WHERE billing_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY billing_id ORDER BY change_id DESC) = 1
),
corrected_billing AS NOT MATERIALIZED (
    SELECT *, NULL::BIGINT AS last_change_id
    FROM billing ANTI JOIN latest_changes USING (billing_id)
    UNION ALL
    SELECT billing_id, region, branch_id, date, customer_id, employee_id, change_id
    FROM latest_changes WHERE op <> 'D'
)
