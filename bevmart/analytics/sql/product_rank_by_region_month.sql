WITH totals AS (
    SELECT region, strftime(date, '%Y-%m') AS year_month, product_id,
           coalesce(sum(quantity), 0)::BIGINT AS quantity, coalesce(sum(liters_sold), 0) AS liters
    FROM sales
    WHERE region IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
)
SELECT region, year_month, product_id, quantity, liters::DOUBLE AS liters_sold,
       (dense_rank() OVER (market ORDER BY quantity DESC))::INT AS quantity_rank,
       (dense_rank() OVER (market ORDER BY liters DESC))::INT AS liters_rank
FROM totals
WINDOW market AS (PARTITION BY region, year_month)
