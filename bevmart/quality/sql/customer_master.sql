SELECT customer_id, customer_type, full_name, birth_date, location_id,
       count(*) OVER same_id AS source_rows,
       count(DISTINCT customer_type) OVER same_id = 2 AS in_both_feeds
FROM customers
WHERE customer_id IS NOT NULL
WINDOW same_id AS (PARTITION BY customer_id)
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY birth_date IS NULL, customer_type DESC, birth_date, full_name NULLS LAST,
             location_id NULLS LAST) = 1
