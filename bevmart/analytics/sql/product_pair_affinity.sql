WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS holding
    FROM (SELECT DISTINCT billing_id, product_id FROM billing_detail
          WHERE billing_id IS NOT NULL AND product_id IS NOT NULL AND quantity > 0)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets,
       baskets / a.holding AS confidence,
       baskets * (SELECT count(DISTINCT billing_id) FROM items) / (a.holding * b.holding) AS lift
FROM items a JOIN items b USING (billing_id)
WHERE a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.holding, b.holding
HAVING baskets >= 5
