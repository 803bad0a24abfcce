"""The results of :mod:`strata.plans.sales_layout` that no writer affects, in DuckDB SQL."""

REGION_REVENUE_FILTERED = """
SELECT region, count(*) AS orders, sum(amount) AS revenue
FROM sales_raw GROUP BY region HAVING region = 'APAC'
"""

SKIPPING_POINT_LOOKUP = (
    "SELECT * FROM sales_raw WHERE region = 'APAC' AND customer_id = 42"
)
