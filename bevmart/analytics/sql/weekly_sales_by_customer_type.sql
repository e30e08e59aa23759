WITH flagged AS (
    SELECT *, customer_id IN (SELECT customer_id FROM customer_retail) AS retail,
           customer_id IN (SELECT customer_id FROM customer_wholesale) AS wholesale
    FROM sales
    WHERE date IS NOT NULL
)
SELECT date_trunc('week', date)::DATE AS week,
       CASE WHEN retail AND wholesale THEN 'Both'
            WHEN retail THEN 'Retail'
            WHEN wholesale THEN 'Wholesale'
            ELSE 'Unknown' END AS customer_type,
       count(DISTINCT customer_id) AS customers, coalesce(sum(quantity), 0)::BIGINT AS quantity,
       coalesce(sum(liters_sold), 0)::DOUBLE AS liters_sold
FROM flagged
GROUP BY ALL
