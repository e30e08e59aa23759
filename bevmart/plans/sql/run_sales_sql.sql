SELECT branch_id, year(date)::INT AS year, count(*) AS row_count,
       count(DISTINCT billing_id) AS bills, sum(revenue)::DOUBLE AS revenue, max(date) AS last_sale
FROM at_every_price
GROUP BY ALL
