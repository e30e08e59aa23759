SELECT (row_number() OVER (ORDER BY date, customer_id))::INT AS position, *
FROM (
    SELECT date::DATE AS date, customer_id, coalesce(sum(quantity), 0)::BIGINT AS quantity,
           coalesce(sum(liters_sold), 0)::DOUBLE AS liters_sold
    FROM sales
    WHERE date IS NOT NULL AND customer_id IS NOT NULL
    GROUP BY 1, 2
)
QUALIFY position <= 20
