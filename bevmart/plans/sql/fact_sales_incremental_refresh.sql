WITH touched_months AS (
    SELECT coalesce(strftime(date, '%Y-%m'), 'unknown')
    FROM (SELECT date FROM billing SEMI JOIN latest_changes USING (billing_id)
          UNION ALL
          SELECT date FROM latest_changes WHERE op <> 'D')
), rebuilt AS (
    SELECT coalesce(strftime(date, '%Y-%m'), 'unknown') AS year_month, count(*) AS row_count,
           coalesce(sum(quantity), 0)::BIGINT AS quantity
    FROM corrected_billing
    LEFT JOIN billing_detail USING (billing_id)
    JOIN catalogue ON catalogue.product_id = coalesce(billing_detail.product_id, -1)
    GROUP BY ALL
)
SELECT *, year_month IN (FROM touched_months) AS touched FROM rebuilt
