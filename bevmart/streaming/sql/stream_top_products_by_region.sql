WITH totals AS (
    SELECT window_start, region, product_id, coalesce(sum(quantity), 0)::BIGINT AS quantity
    FROM (SELECT *, date_trunc('week', date)::DATE - unnest([0, 7, 14, 21]) AS window_start
          FROM sales)
    WHERE region IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
)
SELECT window_start, region,
       (row_number() OVER (PARTITION BY window_start, region
                           ORDER BY quantity DESC, product_id))::INT AS position,
       product_id, quantity
FROM totals
QUALIFY position <= 5
