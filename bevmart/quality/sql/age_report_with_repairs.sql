SELECT detail,
       coalesce(year(date) - year(born)
                - (strftime(date, '%m%d') < strftime(born, '%m%d'))::INT, 0)::INT AS age,
       coalesce(sum(liters_sold), 0)::DOUBLE AS liters_sold,
       coalesce(sum(liters_sold) FILTER (repaired_date IS NOT NULL), 0)::DOUBLE AS liters_repaired
FROM sales
JOIN (SELECT customer_id, repaired_date, coalesce(repaired_date, as_written) AS born
      FROM birth_readings) USING (customer_id)
WHERE detail IS NOT NULL
GROUP BY ALL
