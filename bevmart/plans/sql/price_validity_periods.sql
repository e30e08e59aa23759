SELECT product_id, date_price AS valid_from,
       lead(date_price) OVER (PARTITION BY product_id ORDER BY date_price) AS valid_to,
       price::DOUBLE AS price, previous_price::DOUBLE AS previous_price
FROM (
    SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY date_price) AS previous_price
    FROM dated_prices
)
WHERE price IS DISTINCT FROM previous_price
