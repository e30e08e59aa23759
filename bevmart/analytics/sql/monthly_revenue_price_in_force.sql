SELECT detail, strftime(date, '%Y-%m') AS year_month,
       coalesce(sum(quantity), 0)::BIGINT AS quantity,
       coalesce(sum(revenue), 0)::DOUBLE AS revenue,
       sum(revenue)::DOUBLE / nullif(sum(quantity), 0) AS average_price
FROM priced JOIN catalogue USING (product_id)
WHERE detail IS NOT NULL
GROUP BY ALL
