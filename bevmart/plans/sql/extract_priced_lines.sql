SELECT * EXCLUDE (revenue) REPLACE (price::DOUBLE AS price) FROM at_every_price
