SELECT billing_id, date, customer_id, customer_born, employee_id, seller_hired
FROM billing
LEFT JOIN (SELECT customer_id, min(birth_date) AS customer_born FROM customers GROUP BY ALL)
    USING (customer_id)
LEFT JOIN (SELECT employee_id, min(hired) AS seller_hired FROM staff GROUP BY ALL)
    USING (employee_id)
WHERE date < customer_born OR date < seller_hired
