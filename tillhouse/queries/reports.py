"""Sales, product and customer reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.discovery import extract_known_columns
from tillhouse.operators.scope import Scope, join_header_scope
from tillhouse.plans.loads import get_latest_staff_snapshots
from tillhouse.queries.trial import (
    NIGHTLY_RUN_DATE,
    create_empty_warehouse,
    read,
    read_with_outlet,
    write_and_read_tables,
    read_snapshots,
)
from tillhouse.reports import credit, facts, lineage, products, sales
from tillhouse.sources.folder import TableFolder
from tillhouse.tables import (
    COMBO_COMPONENTS,
    ORDER_DETAILS,
    ORDER_LINES,
    ORDERS,
    PRODUCT_DETAILS,
    PRODUCTS,
    STAFF,
)

RECENT_SALES = Scope(date(2023, 8, 29), date(2023, 9, 11))

_OUTLET_LINES_SQL = """
SELECT line.*, outlet_name, order_date::DATE AS order_day
FROM close_order_detail_orderitem line JOIN close_order header ON header.id = sales_order_id
WHERE outlet_name IS NOT NULL
"""

_OUTLET_DETAILS_SQL = """
SELECT detail.*, outlet_name
FROM close_order_detail detail JOIN close_order header ON header.id::BIGINT = detail.id
WHERE outlet_name IS NOT NULL
"""


def outlet_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily sales per outlet end to end from the raw responses."""
    return sales.daily_sales_from_responses(TableFolder(spark, folder).landing())


def sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return gap-filled daily revenue per outlet, with rolling 7-day and running totals."""
    return sales.sales_trend(read(spark, folder, ORDERS))


SALES_TREND_SQL = """
WITH dated AS (
    SELECT id, outlet_name, order_date::DATE AS order_day, total_amount FROM close_order
    WHERE outlet_name IS NOT NULL AND order_date IS NOT NULL
), calendar AS (
    SELECT outlet_name, unnest(generate_series(opened, closed, INTERVAL 1 DAY))::DATE AS order_day
    FROM (
        SELECT outlet_name, min(order_day) AS opened, max(order_day) AS closed
        FROM dated GROUP BY ALL
    )
), daily AS (
    SELECT outlet_name, order_day, count(id) AS orders, coalesce(sum(total_amount), 0) AS amount
    FROM calendar LEFT JOIN dated USING (outlet_name, order_day) GROUP BY ALL
)
SELECT *, sum(amount) OVER (series ROWS 6 PRECEDING) AS amount_7d,
       sum(amount) OVER series AS running_amount, lag(amount, 7) OVER series AS amount_week_ago
FROM daily WINDOW series AS (PARTITION BY outlet_name ORDER BY order_day)
"""


def payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily payment totals per outlet and payment method."""
    return sales.payment_mix(read_with_outlet(spark, folder, ORDER_DETAILS))


PAYMENT_MIX_SQL = f"""
WITH details AS ({_OUTLET_DETAILS_SQL}), halves(outlet_name, order_day, name, paid) AS (
    SELECT outlet_name, order_date, payment_type_name, payment_amount FROM details
    UNION ALL SELECT outlet_name, order_date, payment_type_name2, payment_amount2 FROM details
), methods AS (
    SELECT outlet_name, order_day,
           coalesce(nullif(lower(trim(name, ' ')), ''), 'unknown') AS method,
           count(*) AS payments, sum(paid) AS amount
    FROM halves WHERE order_day IS NOT NULL AND paid <> 0 GROUP BY ALL
)
SELECT *, amount::DOUBLE / nullif(sum(amount) OVER one_day, 0)::DOUBLE AS share
FROM methods WINDOW one_day AS (PARTITION BY outlet_name, order_day)
"""


def hourly_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders, guests and median total per outlet, weekday and hour, for shift planning."""
    return sales.hourly_traffic(read_with_outlet(spark, folder, ORDER_DETAILS))


HOURLY_TRAFFIC_SQL = f"""
SELECT outlet_name, isodow(order_date)::INT AS weekday, order_time[:2]::INT AS hour_of_day,
       count(*) AS orders, coalesce(sum(total_guest), 0)::BIGINT AS guests,
       median(total_amount::DOUBLE) AS median_total
FROM ({_OUTLET_DETAILS_SQL})
WHERE order_date IS NOT NULL AND regexp_matches(order_time, '^([01][0-9]|2[0-3]):')
GROUP BY ALL
"""


def staff_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders, revenue and discounts per staff member, with names from the latest list."""
    snapshots = read_snapshots(spark, folder, "staff")
    records_df = snapshots.records(get_latest_staff_snapshots(snapshots))
    staff_df = extract_known_columns(records_df, STAFF, sales.STAFF_FIELDS)
    return sales.staff_sales(read_with_outlet(spark, folder, ORDER_DETAILS), staff_df)


def sales_fact_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build line-level facts with outlet, day, customer, product group and allocated charges."""
    source = TableFolder(spark, folder)
    warehouse = create_empty_warehouse(spark)
    lines_df = source.seed(ORDER_LINES)
    details_df = source.read(ORDER_DETAILS)
    facts_df = facts.sales_facts(lines_df, details_df, source.read(PRODUCTS))
    warehouse.overwrite({facts.SALES_FACTS: facts_df})
    return warehouse.read(facts.SALES_FACTS).selectExpr(*facts.SALES_FACTS.columns)


# Fact table lines with unallocated order-level charges, since which lines round up is unspecified.
SALES_LINES_SQL = """
WITH groups AS (
    SELECT outlet_name, id::VARCHAR AS product_id, min(klasifikasi) AS name
    FROM products GROUP BY ALL
)
SELECT line.*, outlet_name, header.order_date::DATE AS order_day, customer_id, serve_by_id,
       order_source, coalesce(groups.name, 'unknown') AS product_group,
       discount_amount AS discount, service_charge_amount AS service, tax_amount AS tax
FROM close_order_detail_orderitem line
LEFT JOIN close_order header ON header.id = sales_order_id
LEFT JOIN close_order_detail detail ON detail.id::VARCHAR = sales_order_id
LEFT JOIN groups USING (outlet_name, product_id)
"""


def credit_receivables(
    spark: SparkSession, folder: str, as_of: date = NIGHTLY_RUN_DATE
) -> DataFrame:
    """Report what is paid, outstanding and overdue for each credit order."""
    orders_df = credit.filter_credit_orders(read(spark, folder, ORDER_DETAILS), as_of)
    (payments_df,) = write_and_read_tables(
        spark, {credit.INSTALMENTS: credit.instalments(orders_df, as_of)}
    ).values()
    joined_df = join_header_scope(ORDER_DETAILS, orders_df, read(spark, folder, ORDERS))
    return credit.compute_receivables(joined_df, payments_df, as_of)


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five products by revenue per outlet and week."""
    return products.top_products(read_with_outlet(spark, folder, ORDER_LINES))


TOP_PRODUCTS_SQL = f"""
WITH sold AS (
    SELECT outlet_name, date_trunc('week', order_day)::DATE AS week_start, product_id,
           coalesce(sum(qty), 0)::BIGINT AS qty, coalesce(sum(amount), 0) AS amount
    FROM ({_OUTLET_LINES_SQL}) WHERE order_day IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL
)
SELECT outlet_name, week_start,
       (row_number() OVER (one_week ORDER BY amount DESC, product_id))::INT AS place,
       product_id, qty, amount,
       amount::DOUBLE / nullif(sum(amount) OVER one_week, 0)::DOUBLE AS share
FROM sold WINDOW one_week AS (PARTITION BY outlet_name, week_start) QUALIFY place <= 5
"""


def margin_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Sum revenue and gross margin by outlet and product group, with subtotals and grand total."""
    lines_df = read_with_outlet(spark, folder, ORDER_LINES)
    return products.margin_rollup(lines_df, read(spark, folder, PRODUCTS))


MARGIN_ROLLUP_SQL = f"""
WITH grouped AS (
    SELECT outlet_name AS outlet, amount, cost_amount, coalesce((
        SELECT min(klasifikasi) FROM products
        WHERE products.outlet_name = line.outlet_name AND products.id::VARCHAR = line.product_id
    ), 'unknown') AS kind
    FROM ({_OUTLET_LINES_SQL}) line
)
SELECT ['outlet_group', 'outlet', 'group', 'total'][grouping(outlet, kind) + 1] AS level,
       coalesce(outlet, '*') AS outlet_name, coalesce(kind, '*') AS product_group,
       count(*) AS line_count, coalesce(sum(amount), 0) AS revenue,
       count(amount - cost_amount) AS costed_lines, coalesce(sum(amount - cost_amount), 0) AS margin
FROM grouped GROUP BY CUBE (outlet, kind)
"""


def combo_component_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Return units sold per outlet and product, both directly and as combo components."""
    lines_df = read_with_outlet(spark, folder, ORDER_LINES)
    return products.component_demand(lines_df, read(spark, folder, COMBO_COMPONENTS))


COMBO_COMPONENT_DEMAND_SQL = f"""
WITH lines AS ({_OUTLET_LINES_SQL}), units(outlet_name, product_id, direct, bundled) AS (
    SELECT outlet_name, product_id, qty, 0 FROM lines WHERE product_combo_id IS NULL
    UNION ALL
    SELECT outlet_name, part.product_id::VARCHAR, 0, lines.qty::BIGINT * part.qty
    FROM lines JOIN (SELECT DISTINCT * FROM products_combo_detail_items) part
    ON part.product_combo_id::VARCHAR = lines.product_combo_id
)
SELECT outlet_name, product_id, coalesce(sum(direct), 0)::BIGINT AS direct_qty,
       coalesce(sum(bundled), 0)::BIGINT AS combo_qty
FROM units WHERE product_id IS NOT NULL GROUP BY ALL
"""


def stock_cover(
    spark: SparkSession, folder: str, period: Scope = RECENT_SALES
) -> DataFrame:
    """Return days of stock left per outlet and product, at the sales rate during ``period``."""
    lines_df = read_with_outlet(spark, folder, ORDER_LINES)
    return products.stock_cover(lines_df, read(spark, folder, PRODUCTS), period)


STOCK_COVER_SQL = f"""
WITH stock AS (
    SELECT outlet_name, id, min(stock_qty) AS stock_qty FROM products
    WHERE outlet_name IS NOT NULL AND id IS NOT NULL AND stock_qty IS NOT NULL GROUP BY ALL
), covered AS (
    SELECT stock.outlet_name, stock.id, stock_qty, coalesce(sum(qty), 0)::BIGINT AS sold_qty
    FROM stock LEFT JOIN ({_OUTLET_LINES_SQL}) line
    ON line.outlet_name = stock.outlet_name AND product_id = stock.id::VARCHAR
       AND order_day BETWEEN '2023-08-29' AND '2023-09-11'
    GROUP BY ALL
)
SELECT *, IF(sold_qty > 0, (greatest(stock_qty, 0) * 14)::DOUBLE / sold_qty, NULL) AS days_left
FROM covered
"""


def basket_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find product pairs bought together across all outlets, as candidates for new combos."""
    return products.basket_pairs(read(spark, folder, ORDER_LINES))


BASKET_PAIRS_SQL = """
WITH entries AS (
    SELECT *, count(*) OVER (PARTITION BY sku) AS support
    FROM (
        SELECT DISTINCT sales_order_id AS basket, product_sku AS sku
        FROM close_order_detail_orderitem
        WHERE sales_order_id IS NOT NULL AND qty > 0 AND product_sku <> ''
    )
), pairs AS (
    SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS baskets,
           a.support AS baskets_a, b.support AS baskets_b
    FROM entries a JOIN entries b ON a.basket = b.basket AND a.sku < b.sku
    GROUP BY ALL HAVING count(*) >= 3
)
SELECT *, baskets * (SELECT count(DISTINCT basket) FROM entries) / (baskets_a * baskets_b) AS lift
FROM pairs
"""


def product_copy_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each copied product back to its root product."""
    return lineage.product_copy_lineage(read(spark, folder, PRODUCT_DETAILS))


PRODUCT_COPY_LINEAGE_SQL = """
WITH RECURSIVE sources AS (
    SELECT id, min(copy_product_id) FILTER (
        copy_product_id IN (SELECT id FROM products_detail)
    ) AS parent
    FROM products_detail WHERE id IS NOT NULL GROUP BY id
), descent(id, root_id, depth) AS (
    SELECT id, id, 0 FROM sources WHERE parent IS NULL
    UNION ALL SELECT sources.id, root_id, depth + 1 FROM sources JOIN descent ON parent = descent.id
)
SELECT id, root_id, depth, root_id IS NULL AS looped FROM sources LEFT JOIN descent USING (id)
"""


def customer_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve customer identities by linking accounts that share an email or phone number."""
    return lineage.customer_identities(read(spark, folder, ORDER_DETAILS))
