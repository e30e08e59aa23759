WITH days AS (
    SELECT date::DATE AS date, count(DISTINCT header) AS bills, sum(quantity) AS quantity,
           sum(liters * quantity) AS liters_sold
    FROM (SELECT *, row_number() OVER () AS header FROM billing)
    LEFT JOIN billing_detail USING (billing_id)
    JOIN catalogue ON catalogue.product_id = coalesce(billing_detail.product_id, -1)
    GROUP BY 1
)
SELECT date, date_trunc('week', date)::DATE AS week, date_trunc('month', date)::DATE AS month,
       year(date)::INT AS year, dayname(date) AS day_name, (isodow(date) - 1)::INT AS week_num,
       month(date)::INT AS month_num, strftime(date, '%d-%b') AS day_month,
       coalesce(bills, 0) AS bills, coalesce(quantity, 0)::BIGINT AS quantity,
       coalesce(liters_sold, 0)::DOUBLE AS liters_sold
FROM (SELECT range::DATE AS date FROM range(DATE '2000-01-01', DATE '2010-01-01', INTERVAL 1 DAY))
LEFT JOIN days USING (date)
