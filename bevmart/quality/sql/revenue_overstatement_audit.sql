SELECT product_id, lines, price_rows, unpriced_lines, all_prices_revenue, in_force_revenue,
       all_prices_revenue / nullif(in_force_revenue, 0) AS ratio
FROM (SELECT product_id, count(*) AS lines, count(*) - count(price) AS unpriced_lines,
             coalesce(sum(revenue), 0)::DOUBLE AS in_force_revenue
      FROM at_price_in_force GROUP BY ALL)
JOIN (SELECT product_id, coalesce(sum(revenue), 0)::DOUBLE AS all_prices_revenue
      FROM at_every_price GROUP BY ALL) USING (product_id)
JOIN (SELECT product_id, count(*) AS price_rows FROM prices GROUP BY ALL) USING (product_id)
