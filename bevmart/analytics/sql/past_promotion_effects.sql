WITH sold AS (
    SELECT region, outlet_id, date_trunc('month', month) AS month, detail, amount
    FROM (SELECT DISTINCT * FROM outlet_sales) JOIN catalogue USING (product_id)
    WHERE detail IS NOT NULL
),
offers AS (
    SELECT * REPLACE (date_trunc('month', month) AS month) FROM promotions
),
campaigns AS (
    SELECT DISTINCT region, detail, month, discount, month - INTERVAL 1 MONTH AS before
    FROM offers
    WHERE region IS NOT NULL AND detail IS NOT NULL AND month IS NOT NULL AND discount IS NOT NULL
),
outlets AS (
    SELECT c.*, s.outlet_id,
           sum(amount) FILTER (s.detail = c.detail AND s.month = c.month) AS own,
           sum(amount) FILTER (s.detail = c.detail AND s.month = c.before) AS own_before,
           sum(amount) FILTER (s.detail <> c.detail AND s.month = c.month) AS other,
           sum(amount) FILTER (s.detail <> c.detail AND s.month = c.before) AS other_before
    FROM campaigns c JOIN sold s ON s.region = c.region AND s.month IN (c.month, c.before)
    WHERE s.outlet_id IS NOT NULL
    GROUP BY ALL
    HAVING count(DISTINCT s.month) = 2
),
arms AS (
    SELECT o.*,
           count(f.outlet_id) = 0 AS control,
           bool_and(coalesce(f.region = o.region AND f.detail = o.detail AND f.month = o.month
                             AND f.discount = o.discount, false)) AS trial
    FROM outlets o
    LEFT JOIN offers f ON f.outlet_id = o.outlet_id AND f.month IN (o.month, o.before)
    GROUP BY ALL
),
effects AS (
    SELECT region, detail, strftime(month, '%Y-%m') AS year_month, discount::DOUBLE AS discount,
           count(*) FILTER (trial) AS trial_outlets,
           count(*) FILTER (control) AS control_outlets,
           coalesce(sum(own) FILTER (trial), 0)::DOUBLE AS revenue,
           coalesce(sum(own_before) FILTER (trial), 0) * (coalesce(sum(own) FILTER (control), 0)
               / nullif(sum(own_before) FILTER (control), 0)) AS expected_revenue,
           coalesce(sum(other) FILTER (trial), 0)::DOUBLE AS other_revenue,
           coalesce(sum(other_before) FILTER (trial), 0) * (coalesce(sum(other) FILTER (control), 0)
               / nullif(sum(other_before) FILTER (control), 0)) AS expected_other_revenue
    FROM campaigns LEFT JOIN arms USING (region, detail, month, discount)
    GROUP BY ALL
)
SELECT *,
       (revenue - expected_revenue) / nullif(expected_revenue, 0) AS gain_rate,
       (expected_other_revenue - other_revenue) / nullif(expected_revenue, 0) AS loss_rate
FROM effects
