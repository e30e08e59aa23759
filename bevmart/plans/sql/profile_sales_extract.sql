WITH raw AS (
    SELECT 'raw' AS stage, count(*) AS row_count, count(COLUMNS(*)) FROM bill_lines
), clean AS (
    SELECT 'clean' AS stage, count(*) AS row_count, count(COLUMNS(*))
    FROM (SELECT date, billing_id, customer_id, coalesce(product_id, -1) AS product_id, quantity
          FROM bill_lines)
)
SELECT stage, column_name,
       CASE WHEN column_name = 'region' THEN 'string'
            WHEN column_name <> 'date' THEN 'bigint'
            WHEN stage = 'raw' THEN 'timestamp_ntz'
            ELSE 'date' END AS data_type,
       row_count, non_null
FROM (FROM raw UNION ALL BY NAME FROM clean)
UNPIVOT (non_null FOR column_name IN (
    billing_id, region, branch_id, date, customer_id, employee_id, product_id, quantity))
