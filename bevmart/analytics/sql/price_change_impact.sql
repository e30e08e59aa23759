WITH changes AS (
    SELECT product_id, date_price AS changed_at,
           (lag(price) OVER (PARTITION BY product_id ORDER BY date_price))::DOUBLE AS old_price,
           price::DOUBLE AS new_price
    FROM dated_prices
    QUALIFY old_price <> new_price
)
SELECT product_id, changed_at, old_price, new_price,
       coalesce(sum(quantity) FILTER (date >= changed_at - INTERVAL 28 DAY AND date < changed_at),
                0)::BIGINT AS quantity_before,
       coalesce(sum(quantity) FILTER (date >= changed_at AND date < changed_at + INTERVAL 28 DAY),
                0)::BIGINT AS quantity_after,
       quantity_after / nullif(quantity_before, 0) AS quantity_ratio
FROM changes LEFT JOIN billed USING (product_id)
GROUP BY 1, 2, 3, 4
