SELECT billing_id, date, product_id, quantity, date_price, price::DOUBLE AS price,
       revenue::DOUBLE AS revenue
FROM at_price_in_force
