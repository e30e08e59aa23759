SELECT region, year(date)::INT AS year,
       coalesce(sum(quantity) FILTER (package = 'Can'), 0)::BIGINT AS can_quantity,
       coalesce(sum(quantity) FILTER (package = 'Bottle'), 0)::BIGINT AS bottle_quantity,
       coalesce(sum(quantity) FILTER (package IS NULL), 0)::BIGINT AS unknown_quantity,
       can_quantity / nullif(can_quantity + bottle_quantity, 0) AS can_share
FROM sales
WHERE region IS NOT NULL AND date IS NOT NULL
GROUP BY 1, 2
