WITH lines AS (
    SELECT quantity,
           (SELECT count(*) FROM billing WHERE billing_id = line.billing_id) AS headers,
           (SELECT count(*) FROM catalogue
            WHERE product_id = coalesce(line.product_id, -1)) AS listings,
           (SELECT count(*) FROM billing JOIN customers USING (customer_id)
            WHERE billing_id = line.billing_id) AS buyers
    FROM billing_detail line
)
SELECT CASE WHEN headers = 0 THEN 'no_bill'
            WHEN listings = 0 THEN 'no_product'
            WHEN buyers = 0 THEN 'no_customer'
            WHEN listings * buyers = 1 THEN 'counted_once'
            ELSE 'multiplied' END AS outcome,
       count(*) AS lines, coalesce(sum(quantity), 0)::BIGINT AS quantity,
       sum(listings * buyers)::BIGINT AS mart_rows,
       coalesce(sum(listings * buyers * quantity), 0)::BIGINT AS mart_quantity
FROM lines
GROUP BY ALL
