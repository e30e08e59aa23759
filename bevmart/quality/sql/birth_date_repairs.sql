SELECT customer_type, customer_id, birth_date, finding, repaired_date
FROM birth_readings
WHERE finding IS NOT NULL
