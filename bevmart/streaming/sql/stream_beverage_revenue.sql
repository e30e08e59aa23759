SELECT strftime(date, '%Y-%m') AS year_month, count(*) AS lines,
       count(*) - count(price) AS unpriced_lines, coalesce(sum(revenue), 0)::DOUBLE AS revenue
FROM at_price_in_force JOIN catalogue USING (product_id)
WHERE detail = 'Energy drink' AND date IS NOT NULL
GROUP BY ALL
