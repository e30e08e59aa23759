WITH centred AS (
    SELECT detail, product_id, ln(quantity) - avg(ln(quantity)) OVER product AS y,
           ln(price) - avg(ln(price)) OVER product AS x,
           count(DISTINCT price) OVER product AS prices
    FROM priced JOIN catalogue USING (product_id)
    WHERE quantity > 0 AND price > 0 AND detail IS NOT NULL
    WINDOW product AS (PARTITION BY detail, product_id)
)
SELECT detail, count(*) AS lines, count(DISTINCT product_id) AS products,
       CASE WHEN max(prices) > 1 THEN sum(x * y) / sum(x * x) END AS elasticity
FROM centred
GROUP BY ALL
