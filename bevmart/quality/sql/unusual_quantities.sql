SELECT billing_id, product_id, quantity, q3 + 3 * (q3 - q1) AS upper_limit
FROM billing_detail
JOIN (SELECT product_id, quantile_cont(quantity, 0.25) AS q1, quantile_cont(quantity, 0.75) AS q3
      FROM billing_detail WHERE quantity > 0 GROUP BY ALL) USING (product_id)
WHERE quantity > upper_limit
