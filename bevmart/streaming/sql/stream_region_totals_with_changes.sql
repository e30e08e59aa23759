SELECT region, strftime(date, '%Y-%m') AS year_month, count(*) AS bills,
       coalesce(sum(units), 0)::BIGINT AS quantity
FROM corrected_billing
LEFT JOIN (SELECT billing_id, sum(quantity) AS units FROM billing_detail GROUP BY ALL)
    USING (billing_id)
WHERE region IS NOT NULL AND date IS NOT NULL
GROUP BY ALL
