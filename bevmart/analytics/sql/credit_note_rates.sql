SELECT detail, year(date)::INT AS year,
       coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS sold,
       coalesce(sum(-quantity) FILTER (quantity < 0), 0)::BIGINT AS credited,
       credited / nullif(sold, 0) AS credit_rate
FROM sales
WHERE detail IS NOT NULL AND date IS NOT NULL AND quantity <> 0
GROUP BY 1, 2
