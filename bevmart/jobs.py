"""Registry of `source`-based jobs by name. Each takes `(spark, source)` and its own options."""

from bevmart.analytics.ages import age_beverage_association, beverage_mix_by_age_band
from bevmart.analytics.baskets import frequent_product_sets, product_pair_affinity
from bevmart.analytics.customers import (
    customer_cohort_retention,
    customer_purchase_profile,
    customer_revenue_concentration,
    top_customers_by_region,
    weekly_sales_by_customer_type,
)
from bevmart.analytics.employees import (
    employee_rank_in_branch,
    employee_sales_correlation,
    revenue_by_employee_tenure,
)
from bevmart.analytics.estimates import (
    approx_active_customers,
    approx_beverage_buyer_overlap,
    approx_bill_value_quantiles,
    approx_heavy_customers_by_branch,
    sampled_region_quantity,
)
from bevmart.analytics.products import (
    beverage_year_over_year,
    credit_note_rates,
    package_mix_by_region,
    product_rank_by_region_month,
    sales_cube,
)
from bevmart.analytics.promotions import past_promotion_effects
from bevmart.analytics.regions import (
    calendar_region_series,
    sales_by_customer_geography,
    sales_calendar,
)
from bevmart.analytics.revenue import (
    monthly_revenue_price_in_force,
    price_change_impact,
    september_peak_check,
)
from bevmart.models.age_groups import age_groups_from_beverage_mix
from bevmart.models.churn import customer_churn_scores
from bevmart.models.discounts import (
    price_elasticity_by_beverage,
    september_promotion_uplift,
    september_uplift_from_trials,
)
from bevmart.models.forecast import monthly_demand_forecast
from bevmart.models.recommendations import product_recommendations
from bevmart.models.sellers import (
    employee_effect_net_of_customers,
    employee_sales_regression,
)
from bevmart.models.tastes import customer_age_estimate, customer_taste_segments
from bevmart.plans.corrections import (
    billing_merge_changes,
    fact_sales_incremental_refresh,
)
from bevmart.plans.deliveries import (
    age_report_from_files,
    discover_xml_fields,
    employee_report_from_workbooks,
    read_customer_xml,
    read_employee_workbooks,
    read_product_files,
    read_region_files,
)
from bevmart.plans.dimensions import (
    dim_customer,
    dim_customer_full,
    dim_employee,
    dim_product,
)
from bevmart.plans.extracts import (
    extract_bill_lines,
    extract_priced_lines,
    profile_sales_extract,
    run_sales_sql,
)
from bevmart.plans.facts import (
    fact_sales,
    fact_sales_customer,
    fact_sales_daily,
    fact_sales_employee,
    fact_sales_price_in_force,
    fact_sales_priced,
)
from bevmart.plans.mart import sales_mart_build
from bevmart.plans.pricing import price_validity_periods
from bevmart.plans.refresh import sales_mart_refresh
from bevmart.plans.reports import (
    daily_customer_sales,
    liters_by_beverage_age,
    liters_by_region,
    monthly_beverage_revenue,
    quantity_by_beverage,
    quantity_by_region,
    report_first_rows,
    revenue_by_employee_profile,
)
from bevmart.plans.upserts import (
    customer_history,
    customer_upsert,
    employee_upsert,
    product_upsert,
)
from bevmart.quality.audits import (
    late_bills_by_branch,
    orphan_key_audit,
    repeated_key_audit,
    revenue_overstatement_audit,
    sales_reconciliation,
    unusual_quantities,
)
from bevmart.quality.customers import (
    customer_identity_clusters,
    customer_master,
    customer_near_matches,
)
from bevmart.quality.repairs import (
    age_report_with_repairs,
    birth_date_repairs,
    impossible_sale_dates,
    region_label_repairs,
)
from bevmart.quality.validation import source_validation
from bevmart.streaming.bills import stream_bill_line_join, stream_distinct_bills
from bevmart.streaming.customers import stream_customer_files, stream_customer_visits
from bevmart.streaming.totals import (
    stream_beverage_revenue,
    stream_daily_customer_sales,
    stream_region_totals_with_changes,
    stream_top_products_by_region,
)

JOBS = {
    job.__name__: job
    for job in (
        billing_merge_changes,
        fact_sales_incremental_refresh,
        age_report_from_files,
        employee_report_from_workbooks,
        read_customer_xml,
        discover_xml_fields,
        read_product_files,
        read_region_files,
        read_employee_workbooks,
        dim_customer,
        dim_customer_full,
        dim_product,
        dim_employee,
        extract_priced_lines,
        profile_sales_extract,
        extract_bill_lines,
        run_sales_sql,
        fact_sales_daily,
        fact_sales,
        fact_sales_priced,
        fact_sales_customer,
        fact_sales_employee,
        fact_sales_price_in_force,
        sales_mart_build,
        sales_mart_refresh,
        price_validity_periods,
        daily_customer_sales,
        quantity_by_region,
        liters_by_region,
        monthly_beverage_revenue,
        quantity_by_beverage,
        liters_by_beverage_age,
        revenue_by_employee_profile,
        report_first_rows,
        customer_upsert,
        customer_history,
        product_upsert,
        employee_upsert,
        orphan_key_audit,
        repeated_key_audit,
        sales_reconciliation,
        revenue_overstatement_audit,
        late_bills_by_branch,
        unusual_quantities,
        customer_master,
        customer_near_matches,
        customer_identity_clusters,
        birth_date_repairs,
        age_report_with_repairs,
        region_label_repairs,
        impossible_sale_dates,
        source_validation,
        beverage_mix_by_age_band,
        age_beverage_association,
        product_pair_affinity,
        frequent_product_sets,
        weekly_sales_by_customer_type,
        top_customers_by_region,
        customer_revenue_concentration,
        customer_purchase_profile,
        customer_cohort_retention,
        employee_sales_correlation,
        revenue_by_employee_tenure,
        employee_rank_in_branch,
        approx_active_customers,
        approx_bill_value_quantiles,
        approx_heavy_customers_by_branch,
        approx_beverage_buyer_overlap,
        sampled_region_quantity,
        product_rank_by_region_month,
        sales_cube,
        beverage_year_over_year,
        package_mix_by_region,
        credit_note_rates,
        calendar_region_series,
        sales_by_customer_geography,
        sales_calendar,
        monthly_revenue_price_in_force,
        september_peak_check,
        price_change_impact,
        age_groups_from_beverage_mix,
        customer_churn_scores,
        price_elasticity_by_beverage,
        september_promotion_uplift,
        past_promotion_effects,
        september_uplift_from_trials,
        monthly_demand_forecast,
        product_recommendations,
        employee_effect_net_of_customers,
        employee_sales_regression,
        customer_age_estimate,
        customer_taste_segments,
        stream_bill_line_join,
        stream_distinct_bills,
        stream_customer_visits,
        stream_customer_files,
        stream_daily_customer_sales,
        stream_beverage_revenue,
        stream_region_totals_with_changes,
        stream_top_products_by_region,
    )
}
