WITH RECURSIVE items AS (
    SELECT DISTINCT billing_id, product_id FROM billing_detail
    WHERE billing_id IS NOT NULL AND product_id IS NOT NULL AND quantity > 0
), basket_count AS (
    SELECT count(DISTINCT billing_id) FROM items
), held (billing_id, ids) AS (
    SELECT DISTINCT billing_id, []::BIGINT[] FROM items
    UNION ALL
    SELECT billing_id, list_append(ids, product_id)
    FROM held JOIN items USING (billing_id)
    WHERE len(ids) = 0 OR product_id > ids[-1]
    QUALIFY count(*) OVER (PARTITION BY ids, product_id)
            >= greatest(10, 0.002 * (FROM basket_count))
)
SELECT array_to_string(ids, ',') AS product_ids, len(ids)::INT AS set_size, count(*) AS baskets,
       baskets / (FROM basket_count) AS support
FROM held
WHERE len(ids) > 0
GROUP BY ids
