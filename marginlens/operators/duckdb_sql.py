"""Reference SQL for the reports, written for DuckDB over the raw tables.

Each constant states, independently of the Spark code, what one report
returns with its default parameters: it uses the literal forms (``NOT
EXISTS`` for the current order version, ``LAG`` for purchase gaps, ``IN`` /
``NOT IN`` for cohorts, a per-line bridge for line weighting) so that a
comparison tests the set-based rewrites of the Spark operators.  The raw
tables must be registered under their own names.

DuckDB's decimal division returns a double, so the exact net unit price is
computed in integer micro-units with half-away-from-zero rounding.
"""

from __future__ import annotations

# Current version of each order (greatest modified_at; exact copies once) and
# one row per order line.
_CURRENT = """
orders_now AS (
    SELECT DISTINCT h.* FROM order_headers h
    WHERE NOT EXISTS (
        SELECT 1 FROM order_headers n WHERE n.order_id = h.order_id AND n.modified_at > h.modified_at)
),
lines_now AS (SELECT DISTINCT * FROM order_details)"""


def _per_unit(amount: str) -> str:
    """An amount / quantity, rounded half away from zero to 6 places, exactly."""
    return f"""CAST(CAST(
    sign(CAST(({amount}) * 1000000 AS HUGEINT)) * sign(d.order_qty)
    * ((abs(CAST(({amount}) * 1000000 AS HUGEINT)) * 2 + abs(d.order_qty)) // (2 * abs(d.order_qty)))
    AS DECIMAL(31, 0)) * 0.000001 AS DECIMAL(38, 6))"""


_NET_UNIT = _per_unit("d.line_total")
_UNIT_PROFIT = _per_unit("d.line_total - p.standard_cost * d.order_qty")

_PANEL = _CURRENT + f""",
panel AS (
    SELECT o.order_id, d.detail_id, o.order_date,
           CAST(year(o.order_date) AS INTEGER) AS order_year,
           CAST(month(o.order_date) AS INTEGER) AS order_month,
           o.subtotal, d.order_qty, d.product_id, d.unit_price, d.unit_price_discount, d.line_total,
           p.product_name, p.standard_cost,
           CASE WHEN d.order_qty <> 0 THEN {_UNIT_PROFIT} END AS unit_profit,
           CAST(d.line_total - p.standard_cost * d.order_qty AS DECIMAL(38, 6)) AS line_profit,
           CASE WHEN d.order_qty <> 0 THEN {_NET_UNIT} END AS net_unit_price
    FROM orders_now o
    LEFT JOIN lines_now d ON d.order_id = o.order_id
    LEFT JOIN products p ON p.product_id = d.product_id
)"""

_HIERARCHY = """
hierarchy AS (
    SELECT p.product_id, p.product_name, s.category_id, c.category_name, s.subcategory_id, s.subcategory_name
    FROM products p
    LEFT JOIN product_subcategories s ON s.subcategory_id = p.subcategory_id
    LEFT JOIN product_categories c ON c.category_id = s.category_id
)"""

_PANEL_COLUMNS = """order_id, detail_id, order_date, order_year, order_month, subtotal, order_qty, product_id,
       unit_price, unit_price_discount, line_total, product_name, standard_cost, unit_profit, line_profit"""

SALES_PANEL_SQL = f"WITH {_PANEL}\nSELECT {_PANEL_COLUMNS} FROM panel"
SALES_PANEL_ROUNDTRIP_SQL = SALES_PANEL_SQL

PRODUCT_HIERARCHY_SQL = f"WITH {_HIERARCHY}\nSELECT * FROM hierarchy"

CUSTOMER_LINES_SQL = f"""WITH {_CURRENT}
SELECT o.customer_id, o.order_id, o.order_date, d.detail_id, d.product_id, d.order_qty, d.unit_price,
       d.unit_price_discount
FROM orders_now o JOIN lines_now d ON d.order_id = o.order_id"""

_BRIDGE = """
bridge AS (
    SELECT o.customer_id, s.subcategory_name
    FROM orders_now o
    JOIN lines_now d ON d.order_id = o.order_id
    JOIN products p ON p.product_id = d.product_id
    JOIN product_subcategories s ON s.subcategory_id = p.subcategory_id
)"""

CUSTOMER_SUBCATEGORIES_SQL = f"WITH {_CURRENT}, {_BRIDGE}\nSELECT customer_id, subcategory_name FROM bridge"


def _monthly(year: int) -> str:
    return f"""WITH {_PANEL}
SELECT order_month, sum(line_total) AS income, sum(line_profit) AS profit
FROM panel WHERE order_year = {year}
GROUP BY order_month ORDER BY order_month"""


MONTHLY_PERFORMANCE_SQL = _monthly(2013)

MONTHLY_INCOME_RANK_SQL = f"""WITH {_PANEL}
SELECT order_month, sum(line_total) AS income, sum(line_profit) AS profit,
       CAST(rank() OVER (ORDER BY sum(line_total) ASC NULLS FIRST) AS INTEGER) AS income_rank
FROM panel WHERE order_year = 2012
GROUP BY order_month ORDER BY order_month"""


def _years(first: int, last: int, months: tuple[int, int] | None, order_by: str) -> str:
    month_filter = f"AND order_month BETWEEN {months[0]} AND {months[1]}" if months else ""
    return f"""WITH {_PANEL}
SELECT order_year, sum(line_total) AS income, sum(line_profit) AS profit
FROM panel WHERE order_year BETWEEN {first} AND {last} {month_filter}
GROUP BY order_year ORDER BY {order_by} ASC NULLS FIRST"""


SECOND_HALF_BY_YEAR_SQL = _years(2011, 2013, (7, 12), "income")
FIRST_HALF_BY_YEAR_SQL = _years(2012, 2014, (1, 6), "profit")
FULL_YEAR_COMPARISON_SQL = _years(2012, 2013, None, "income")

MONTHLY_PERFORMANCE_ALL_YEARS_SQL = f"""WITH {_PANEL}
SELECT order_year, order_month, count(DISTINCT order_id) AS orders, count(detail_id) AS lines,
       sum(line_total) AS income, sum(line_profit) AS profit
FROM panel GROUP BY order_year, order_month ORDER BY order_year, order_month"""

QUARTERLY_PERFORMANCE_SQL = f"""WITH {_PANEL},
q AS (SELECT order_year, CAST(quarter(order_date) AS INTEGER) AS quarter,
             sum(line_total) AS income, sum(line_profit) AS profit
      FROM panel GROUP BY 1, 2)
SELECT order_year, quarter, income, profit,
       CASE WHEN income <> 0 THEN CAST(profit AS DOUBLE) / CAST(income AS DOUBLE) END AS margin
FROM q ORDER BY order_year, quarter"""

REVENUE_GROWTH_YOY_SQL = f"""WITH {_PANEL},
m AS (SELECT order_year, order_month, sum(line_total) AS income FROM panel GROUP BY 1, 2)
SELECT m.order_year, m.order_month, m.income, p.income AS prev_income,
       CASE WHEN p.income <> 0 THEN CAST(m.income - p.income AS DOUBLE) / CAST(p.income AS DOUBLE) END AS growth
FROM m LEFT JOIN m p ON p.order_year = m.order_year - 1 AND p.order_month = m.order_month
ORDER BY 1, 2"""

SEASONAL_PEAK_MONTHS_SQL = f"""WITH {_PANEL}
SELECT order_year, order_month, sum(line_total) AS income, sum(line_profit) AS profit,
       CAST(rank() OVER (PARTITION BY order_year ORDER BY sum(line_total) DESC NULLS LAST) AS INTEGER) AS peak_rank
FROM panel GROUP BY order_year, order_month"""

LOSS_MAKING_MONTHS_SQL = f"""WITH {_PANEL}
SELECT order_year, order_month, sum(line_total) AS income, sum(line_profit) AS profit
FROM panel GROUP BY order_year, order_month HAVING sum(line_profit) < 0"""


def _loss_lines(match_on: str) -> str:
    return f"""WITH {_PANEL}, {_HIERARCHY},
loss AS (
    SELECT b.detail_id, b.product_name, h.category_name, h.subcategory_name, b.unit_price,
           b.unit_price_discount, b.net_unit_price, b.standard_cost, b.unit_profit, b.order_qty
    FROM panel b LEFT JOIN hierarchy h ON h.{match_on} = b.{match_on}
    WHERE b.order_year = 2012 AND b.order_month IN (4, 6) AND b.unit_profit <= 0
)"""


_LOSS_COLUMNS = """detail_id, product_name, category_name, subcategory_name, unit_price, unit_price_discount,
       net_unit_price, standard_cost, unit_profit"""

LOSS_LINES_SQL = _loss_lines("product_id") + f"\nSELECT {_LOSS_COLUMNS} FROM loss ORDER BY unit_profit"
LOSS_LINES_BY_NAME_SQL = _loss_lines("product_name") + f"\nSELECT {_LOSS_COLUMNS} FROM loss ORDER BY unit_profit"

_LOSS_GROUPS = _loss_lines("product_id") + """,
groups AS (
    SELECT category_name, subcategory_name, product_name, unit_profit, count(*) AS qty
    FROM loss GROUP BY category_name, subcategory_name, product_name, unit_profit
)"""

LOSS_GROUPS_SQL = _LOSS_GROUPS + "\nSELECT * FROM groups"

TOP_LOSS_PRODUCTS_SQL = _LOSS_GROUPS + """
SELECT CAST(row_number() OVER (ORDER BY unit_profit * qty ASC NULLS FIRST, category_name ASC NULLS FIRST,
                               subcategory_name ASC NULLS FIRST, product_name ASC NULLS FIRST,
                               unit_profit ASC NULLS FIRST) AS INTEGER) AS position,
       category_name, subcategory_name, product_name, CAST(unit_profit * qty AS DECIMAL(38, 6)) AS total_profit
FROM groups
QUALIFY position <= 10
ORDER BY position"""

LOSS_BY_SUBCATEGORY_SQL = _LOSS_GROUPS + """
SELECT category_name, subcategory_name, CAST(sum(unit_profit * qty) AS DECIMAL(38, 6)) AS total_profit
FROM groups GROUP BY category_name, subcategory_name ORDER BY total_profit"""

LOSS_BY_SUBCATEGORY_UNITS_SQL = _loss_lines("product_id") + """
SELECT category_name, subcategory_name, CAST(sum(order_qty) AS BIGINT) AS units,
       CAST(sum(unit_profit * order_qty) AS DECIMAL(38, 6)) AS total_profit
FROM loss GROUP BY category_name, subcategory_name ORDER BY total_profit"""

CATEGORY_PERFORMANCE_ROLLUP_SQL = f"""WITH {_PANEL}, {_HIERARCHY}
SELECT CASE grouping(h.category_id, h.subcategory_id) WHEN 0 THEN 'subcategory' WHEN 1 THEN 'category'
            ELSE 'total' END AS level,
       h.category_id,
       CASE WHEN grouping(h.category_id) = 0 THEN max(h.category_name) END AS category_name,
       h.subcategory_id,
       CASE WHEN grouping(h.subcategory_id) = 0 THEN max(h.subcategory_name) END AS subcategory_name,
       sum(b.line_total) AS income, sum(b.line_profit) AS profit, CAST(sum(b.order_qty) AS BIGINT) AS units
FROM panel b LEFT JOIN hierarchy h ON h.product_id = b.product_id
WHERE b.product_id IS NOT NULL
GROUP BY ROLLUP (h.category_id, h.subcategory_id)"""

PROFIT_BY_DISCOUNT_BAND_SQL = f"""WITH {_PANEL}
SELECT unit_price_discount, count(*) AS lines, CAST(sum(order_qty) AS BIGINT) AS units,
       sum(line_total) AS income, sum(line_profit) AS profit,
       count(*) FILTER (WHERE unit_profit <= 0) AS loss_lines,
       CAST(count(*) FILTER (WHERE unit_profit <= 0) AS DOUBLE) / count(*) AS loss_share
FROM panel WHERE detail_id IS NOT NULL GROUP BY unit_price_discount ORDER BY unit_price_discount"""

MINIMUM_MARGIN_VIOLATIONS_SQL = f"""WITH {_PANEL}, {_HIERARCHY},
per_product AS (
    SELECT product_id, CAST(sum(order_qty) AS BIGINT) AS units, sum(line_total) AS net, max(standard_cost) AS cost
    FROM panel WHERE order_qty > 0 AND standard_cost IS NOT NULL GROUP BY product_id
)
SELECT q.product_id, h.product_name, h.category_name, h.subcategory_name, q.units,
       CAST(q.net AS DOUBLE) / CAST(q.units AS DOUBLE) AS avg_net_price,
       CAST(q.cost * 1.10 AS DOUBLE) AS required_price
FROM per_product q LEFT JOIN hierarchy h ON h.product_id = q.product_id
WHERE q.net < q.cost * 1.10 * q.units"""

UNPROFITABLE_PRODUCTS_SQL = f"""WITH {_PANEL}
SELECT b.product_id, max(p.product_name) AS product_name, count(*) AS lines, CAST(sum(b.order_qty) AS BIGINT) AS units,
       sum(b.line_total) AS income, sum(b.line_profit) AS profit
FROM panel b LEFT JOIN products p ON p.product_id = b.product_id
WHERE b.product_id IS NOT NULL
GROUP BY b.product_id HAVING sum(b.line_profit) < 0"""

BEST_SELLING_PRODUCTS_PER_PERIOD_SQL = f"""WITH {_PANEL},
per_product AS (
    SELECT order_year, order_month, product_id, max(product_name) AS product_name,
           sum(line_total) AS income, CAST(sum(order_qty) AS BIGINT) AS units
    FROM panel WHERE product_id IS NOT NULL GROUP BY 1, 2, 3
)
SELECT order_year, order_month,
       CAST(row_number() OVER (PARTITION BY order_year, order_month ORDER BY income DESC NULLS LAST, product_id)
            AS INTEGER) AS month_rank,
       product_id, product_name, income, units
FROM per_product QUALIFY month_rank <= 5"""

SUBCATEGORY_PAIRS_BOUGHT_TOGETHER_SQL = f"""WITH {_CURRENT},
order_subcategories AS (
    SELECT DISTINCT o.order_id, p.subcategory_id
    FROM orders_now o JOIN lines_now d ON d.order_id = o.order_id
    JOIN products p ON p.product_id = d.product_id
    WHERE p.subcategory_id IS NOT NULL
)
SELECT a.subcategory_id AS subcategory_a, b.subcategory_id AS subcategory_b,
       sa.subcategory_name AS name_a, sb.subcategory_name AS name_b, count(*) AS orders_together
FROM order_subcategories a
JOIN order_subcategories b ON a.order_id = b.order_id AND a.subcategory_id < b.subcategory_id
LEFT JOIN product_subcategories sa ON sa.subcategory_id = a.subcategory_id
LEFT JOIN product_subcategories sb ON sb.subcategory_id = b.subcategory_id
GROUP BY 1, 2, 3, 4"""

# ------------------------------------------------------------------ customers

_CUSTOMER_METRICS = _CURRENT + """,
customer_lines AS (
    SELECT o.customer_id, o.order_id, o.order_date, d.*
    FROM orders_now o JOIN lines_now d ON d.order_id = o.order_id
),
order_days AS (
    SELECT customer_id, min(CAST(order_date AS DATE)) AS first_day, max(CAST(order_date AS DATE)) AS last_day,
           CAST(sum(subtotal) AS DOUBLE) AS purchase_value, count(*) AS order_count,
           CAST(sum(subtotal) AS DOUBLE) / count(*) AS avg_purchase_value
    FROM orders_now GROUP BY customer_id
),
line_days AS (
    SELECT DISTINCT o.customer_id, CAST(o.order_date AS DATE) AS day
    FROM orders_now o WHERE o.order_id IN (SELECT order_id FROM lines_now)
),
discount_days AS (
    SELECT DISTINCT o.customer_id, CAST(o.order_date AS DATE) AS day
    FROM orders_now o
    WHERE o.order_id IN (SELECT order_id FROM lines_now WHERE unit_price_discount > 0)
),
purchase_gaps AS (
    SELECT customer_id, avg(CAST(gap AS DOUBLE)) AS purchase_gap_days FROM (
        SELECT customer_id, coalesce(date_diff('day', lag(day) OVER (PARTITION BY customer_id ORDER BY day), day), 1) AS gap
        FROM line_days) GROUP BY customer_id
),
discount_gaps AS (
    SELECT customer_id, avg(CAST(gap AS DOUBLE)) AS discount_gap_days FROM (
        SELECT customer_id, coalesce(date_diff('day', lag(day) OVER (PARTITION BY customer_id ORDER BY day), day), 1) AS gap
        FROM discount_days) GROUP BY customer_id
),
line_metrics AS (
    SELECT customer_id,
           count(*) FILTER (WHERE unit_price_discount > 0) AS discount_lines,
           CAST(sum(unit_price_discount) AS DOUBLE) AS discount_rate_sum,
           CAST(sum((unit_price - unit_price * unit_price_discount) * order_qty)
                FILTER (WHERE unit_price_discount > 0) AS DOUBLE) AS paid,
           CAST(sum(unit_price * unit_price_discount * order_qty)
                FILTER (WHERE unit_price_discount > 0) AS DOUBLE) AS saved
    FROM customer_lines GROUP BY customer_id
),
metrics AS (
    SELECT d.customer_id, d.purchase_value, d.order_count, d.avg_purchase_value,
           CAST(date_diff('day', d.first_day, d.last_day) AS INTEGER) AS life_span_days,
           g.purchase_gap_days, x.discount_gap_days,
           d.avg_purchase_value * g.purchase_gap_days * date_diff('day', d.first_day, d.last_day) AS lifetime_value,
           coalesce(l.discount_lines, 0) AS discount_lines,
           l.discount_rate_sum,
           coalesce(l.paid, 0) AS discounted_spend_sum,
           coalesce(l.paid / nullif(l.discount_lines, 0), 0) AS discounted_spend_avg,
           coalesce(l.saved, 0) AS discount_saving_sum,
           coalesce(l.saved / nullif(l.discount_lines, 0), 0) AS discount_saving_avg
    FROM order_days d
    LEFT JOIN purchase_gaps g ON g.customer_id = d.customer_id
    LEFT JOIN discount_gaps x ON x.customer_id = d.customer_id
    LEFT JOIN line_metrics l ON l.customer_id = d.customer_id
),
discounted AS (SELECT DISTINCT customer_id FROM customer_lines WHERE unit_price_discount > 0),
customer_panel AS (
    SELECT customer_id, purchase_value, purchase_gap_days, life_span_days, lifetime_value, discount_lines,
           discount_gap_days, discount_rate_sum, discounted_spend_avg, discounted_spend_sum
    FROM metrics WHERE customer_id IN (SELECT customer_id FROM customers)
)"""


def _per_customer(columns: str, empty: dict[str, str] | None = None) -> str:
    empty = empty or {}
    picked = ", ".join(
        f"coalesce(m.{c}, {empty[c]}) AS {c}" if c in empty else f"m.{c}" for c in columns.split(", ")
    )
    return f"""WITH {_CUSTOMER_METRICS}
SELECT c.customer_id, {picked}
FROM customers c LEFT JOIN metrics m ON m.customer_id = c.customer_id"""


CUSTOMER_PURCHASE_VALUE_SQL = _per_customer("purchase_value")
CUSTOMER_PURCHASE_FREQUENCY_SQL = _per_customer("purchase_gap_days")
CUSTOMER_LIFE_SPAN_SQL = _per_customer("life_span_days")
CUSTOMER_DISCOUNT_COUNT_SQL = _per_customer("discount_lines", {"discount_lines": "0"})
CUSTOMER_DISCOUNT_RATE_SUM_SQL = _per_customer("discount_rate_sum")
CUSTOMER_DISCOUNT_GAP_SQL = _per_customer("discount_gap_days")
CUSTOMER_DISCOUNTED_SPEND_SUM_SQL = _per_customer("discounted_spend_sum", {"discounted_spend_sum": "0.0"})
CUSTOMER_DISCOUNTED_SPEND_AVG_SQL = _per_customer("discounted_spend_avg", {"discounted_spend_avg": "0.0"})
CUSTOMER_ORDER_COUNT_SQL = _per_customer("order_count", {"order_count": "0"})
CUSTOMER_AVG_PURCHASE_VALUE_SQL = _per_customer("avg_purchase_value")
CUSTOMER_LIFETIME_VALUE_SQL = _per_customer("lifetime_value")
CUSTOMER_DISCOUNT_SAVING_SQL = _per_customer(
    "discount_saving_sum, discount_saving_avg", {"discount_saving_sum": "0.0", "discount_saving_avg": "0.0"}
)

CUSTOMER_PANEL_ALL_SQL = f"WITH {_CUSTOMER_METRICS}\nSELECT * FROM customer_panel"
CUSTOMER_PANEL_VIEW_SQL = CUSTOMER_PANEL_ALL_SQL
CUSTOMER_PANEL_DISCOUNTED_SQL = (
    f"WITH {_CUSTOMER_METRICS}\nSELECT * FROM customer_panel WHERE customer_id IN (SELECT customer_id FROM discounted)"
)
CUSTOMER_PANEL_UNDISCOUNTED_SQL = (
    f"WITH {_CUSTOMER_METRICS}\n"
    "SELECT * FROM customer_panel WHERE customer_id NOT IN (SELECT customer_id FROM discounted)"
)
DISCOUNTED_CUSTOMERS_SQL = f"WITH {_CUSTOMER_METRICS}\nSELECT customer_id FROM discounted"


def _life_span(condition: str) -> str:
    return f"""WITH {_CUSTOMER_METRICS},
spans AS (
    SELECT customer_id, date_diff('day', min(CAST(order_date AS DATE)), max(CAST(order_date AS DATE))) AS span
    FROM orders_now WHERE customer_id {condition} (SELECT customer_id FROM discounted) GROUP BY customer_id
)
SELECT CAST(sum(span) // count(*) AS BIGINT) AS avg_life_span_days FROM spans"""


LIFE_SPAN_DISCOUNTED_SQL = _life_span("IN")
LIFE_SPAN_UNDISCOUNTED_SQL = _life_span("NOT IN")

PURCHASE_VALUE_DISCOUNTED_SQL = (
    f"WITH {_CUSTOMER_METRICS}\nSELECT avg(purchase_value) AS avg_customer_purchase_value FROM customer_panel "
    "WHERE customer_id IN (SELECT customer_id FROM discounted)"
)
PURCHASE_VALUE_UNDISCOUNTED_SQL = (
    f"WITH {_CUSTOMER_METRICS}\nSELECT avg(purchase_value) AS avg_customer_purchase_value FROM customer_panel "
    "WHERE customer_id NOT IN (SELECT customer_id FROM discounted)"
)


def _subcategory_value(condition: str) -> str:
    return f"""WITH {_CUSTOMER_METRICS}, {_BRIDGE}
SELECT l.subcategory_name,
       avg(p.purchase_value) AS avg_customer_purchase_value,
       CAST(sum(p.life_span_days) // count(p.life_span_days) AS BIGINT) AS avg_life_span_days,
       avg(p.lifetime_value) AS avg_lifetime_value,
       CAST(sum(p.discount_lines) // count(p.discount_lines) AS BIGINT) AS avg_discount_lines,
       avg(p.discounted_spend_avg) AS avg_discounted_spend,
       avg(p.discount_gap_days) AS avg_discount_gap_days,
       avg(p.purchase_gap_days) AS avg_purchase_gap_days,
       avg(p.discount_rate_sum) AS avg_discount_rate_sum
FROM bridge l JOIN customer_panel p ON p.customer_id = l.customer_id
WHERE p.customer_id {condition} (SELECT customer_id FROM discounted)
GROUP BY l.subcategory_name"""


SUBCATEGORY_VALUE_DISCOUNTED_SQL = _subcategory_value("IN")
SUBCATEGORY_VALUE_UNDISCOUNTED_SQL = _subcategory_value("NOT IN")

SUBCATEGORY_VALUE_PER_CUSTOMER_SQL = f"""WITH {_CUSTOMER_METRICS}, {_BRIDGE},
pairs AS (SELECT DISTINCT customer_id, subcategory_name FROM bridge)
SELECT CASE WHEN p.customer_id IN (SELECT customer_id FROM discounted) THEN 'discounted' ELSE 'undiscounted' END
           AS cohort,
       l.subcategory_name, count(*) AS customers,
       avg(p.purchase_value) AS avg_customer_purchase_value,
       avg(CAST(p.life_span_days AS DOUBLE)) AS avg_life_span_days,
       avg(p.lifetime_value) AS avg_lifetime_value,
       avg(CAST(p.discount_lines AS DOUBLE)) AS avg_discount_lines
FROM pairs l JOIN customer_panel p ON p.customer_id = l.customer_id
GROUP BY 1, 2"""

DISCOUNT_COHORT_COMPARISON_SQL = f"""WITH {_CUSTOMER_METRICS},
labelled AS (
    SELECT *, CASE WHEN customer_id IN (SELECT customer_id FROM discounted) THEN 'discounted'
                   ELSE 'undiscounted' END AS cohort
    FROM customer_panel
),
cohorts AS (SELECT 'discounted' AS cohort UNION ALL SELECT 'undiscounted')
SELECT c.cohort, count(l.customer_id) AS customers, sum(l.purchase_value) AS total_purchase_value,
       avg(l.purchase_value) AS avg_purchase_value, avg(CAST(l.life_span_days AS DOUBLE)) AS avg_life_span_days,
       avg(l.lifetime_value) AS avg_lifetime_value, avg(l.purchase_gap_days) AS avg_purchase_gap_days
FROM cohorts c LEFT JOIN labelled l ON l.cohort = c.cohort
GROUP BY c.cohort"""

CUSTOMER_VALUE_BY_DISCOUNT_GAP_BAND_SQL = f"""WITH {_CUSTOMER_METRICS}
SELECT CAST(50 * floor(discount_gap_days / 50) AS INTEGER) AS band_start, count(*) AS customers,
       avg(lifetime_value) AS avg_lifetime_value, avg(purchase_value) AS avg_purchase_value,
       avg(CAST(discount_lines AS DOUBLE)) AS avg_discount_lines
FROM customer_panel
WHERE customer_id IN (SELECT customer_id FROM discounted) AND discount_gap_days IS NOT NULL
GROUP BY 1"""


DISCOUNT_DEPTH_LIFETIME_VALUE_SQL = f"""WITH {_CUSTOMER_METRICS},
depth AS (
    SELECT customer_id, count(*) AS lines, sum(unit_price_discount) AS rate_sum
    FROM customer_lines GROUP BY customer_id
)
SELECT CAST(5 * floor(CAST(d.rate_sum * 100 AS DOUBLE) / (d.lines * 5)) AS INTEGER) AS band_start_pct,
       count(*) AS customers, avg(CAST(d.rate_sum AS DOUBLE) / d.lines) AS avg_discount_rate,
       avg(p.lifetime_value) AS avg_lifetime_value, avg(p.purchase_value) AS avg_purchase_value
FROM customer_panel p JOIN depth d ON d.customer_id = p.customer_id
GROUP BY 1 ORDER BY 1"""

# ------------------------------------------------------------------ data quality and analytics

ORDER_REVISION_AUDIT_SQL = """WITH versions AS (SELECT DISTINCT * FROM order_headers),
ranked AS (
    SELECT order_id, modified_at, status, subtotal,
           count(*) OVER (PARTITION BY order_id) AS versions,
           row_number() OVER (PARTITION BY order_id ORDER BY modified_at) AS first_rank,
           row_number() OVER (PARTITION BY order_id ORDER BY modified_at DESC) AS last_rank
    FROM versions
)
SELECT f.order_id, f.versions, f.modified_at AS first_modified_at, c.modified_at AS current_modified_at,
       f.status AS first_status, c.status AS current_status, f.subtotal AS first_subtotal,
       c.subtotal AS current_subtotal, CAST(c.subtotal - f.subtotal AS DECIMAL(20, 4)) AS subtotal_change,
       f.status IS DISTINCT FROM c.status AS status_changed
FROM ranked f JOIN ranked c ON c.order_id = f.order_id AND c.last_rank = 1
WHERE f.first_rank = 1 AND f.versions >= 2"""

LATE_ARRIVAL_REPORT_SQL = f"""WITH {_CURRENT}
SELECT CAST(year(o.order_date) AS INTEGER) AS order_year, CAST(month(o.order_date) AS INTEGER) AS order_month,
       count(DISTINCT o.order_id) AS orders,
       count(DISTINCT o.order_id) FILTER (WHERE o.modified_at > o.order_date + INTERVAL 30 DAY) AS late_orders,
       count(d.detail_id) AS lines,
       count(d.detail_id) FILTER (WHERE d.modified_at > o.order_date + INTERVAL 30 DAY) AS late_lines,
       sum(d.line_total) FILTER (WHERE d.modified_at > o.order_date + INTERVAL 30 DAY) AS late_income
FROM orders_now o LEFT JOIN lines_now d ON d.order_id = o.order_id
GROUP BY 1, 2"""

ORPHAN_ORDERS_SQL = f"""WITH {_CURRENT}
SELECT order_id, customer_id, order_date, subtotal FROM orders_now
WHERE customer_id NOT IN (SELECT customer_id FROM customers)"""

SUBTOTAL_RECONCILIATION_SQL = f"""WITH {_CURRENT},
sums AS (SELECT order_id, sum(line_total) AS line_sum, count(*) AS lines FROM lines_now GROUP BY order_id)
SELECT o.order_id, o.subtotal, s.line_sum, coalesce(s.lines, 0) AS lines,
       CAST(o.subtotal - s.line_sum AS DECIMAL(38, 6)) AS difference
FROM orders_now o LEFT JOIN sums s ON s.order_id = o.order_id
WHERE s.line_sum IS NULL OR abs(o.subtotal - s.line_sum) > 0.0001"""

DUPLICATE_PRODUCT_NAMES_SQL = r"""SELECT lower(upper(regexp_replace(product_name, '^\s+|\s+$', '', 'g'))) AS name_key,
       count(DISTINCT product_id) AS products, count(DISTINCT product_name) AS exact_variants,
       list_sort(list(DISTINCT product_id)) AS product_ids
FROM products GROUP BY 1 HAVING count(DISTINCT product_id) >= 2"""


def _row_report(table: str, key: str) -> str:
    return f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS distinct_rows,
       (SELECT count(DISTINCT {key}) FROM {table}) AS distinct_keys"""


DUPLICATE_ROW_REPORT_SQL = "SELECT *, distinct_rows - distinct_keys AS extra_versions FROM (\n" + "\nUNION ALL\n".join(
    _row_report(t, k)
    for t, k in (
        ("order_headers", "order_id"), ("order_details", "detail_id"), ("customers", "customer_id"),
        ("products", "product_id"),
    )
) + "\n)"

CUSTOMER_MONTHLY_RETENTION_SQL = f"""WITH {_CURRENT},
active AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month FROM orders_now),
first AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM first GROUP BY cohort_month)
SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, a.month) AS INTEGER) AS months_after,
       s.cohort_size, count(*) AS active_customers
FROM active a JOIN first f ON f.customer_id = a.customer_id JOIN sizes s ON s.cohort_month = f.cohort_month
GROUP BY 1, 2, 3"""

TOP_CUSTOMERS_BY_VALUE_SQL = f"""WITH {_CURRENT},
values_ AS (
    SELECT c.customer_id, CAST(sum(o.subtotal) AS DOUBLE) AS purchase_value, count(o.order_id) AS order_count
    FROM customers c JOIN orders_now o ON o.customer_id = c.customer_id GROUP BY c.customer_id
)
SELECT CAST(row_number() OVER (ORDER BY purchase_value DESC, customer_id) AS INTEGER) AS position,
       customer_id, purchase_value, order_count
FROM values_ QUALIFY position <= 100 ORDER BY position"""


CUSTOMER_METRIC_SQL_FUNCTIONS_SQL = f"""WITH {_CUSTOMER_METRICS}
SELECT c.customer_id, m.purchase_value, m.purchase_gap_days, m.life_span_days,
       coalesce(m.discount_lines, 0) AS discount_lines, m.discount_rate_sum, m.discount_gap_days,
       coalesce(m.discounted_spend_sum, 0.0) AS discounted_spend_sum,
       coalesce(m.discounted_spend_avg, 0.0) AS discounted_spend_avg, coalesce(m.order_count, 0) AS order_count
FROM customers c LEFT JOIN metrics m ON m.customer_id = c.customer_id"""


# ------------------------------------------------------------------ ingest

INGEST_ORDER_HEADERS_SQL = """WITH valid AS (
    SELECT DISTINCT * FROM order_headers
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL AND subtotal IS NOT NULL
      AND subtotal >= 0 AND coalesce(tax_amt, 0) >= 0 AND coalesce(freight, 0) >= 0
)
SELECT v.*, v.customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) AS is_orphan
FROM valid v
WHERE NOT EXISTS (SELECT 1 FROM valid n WHERE n.order_id = v.order_id AND n.modified_at > v.modified_at)"""

INGEST_ORDER_DETAILS_SQL = """SELECT DISTINCT * FROM order_details
WHERE detail_id IS NOT NULL AND order_id IS NOT NULL AND product_id IS NOT NULL AND order_qty IS NOT NULL
  AND unit_price IS NOT NULL AND line_total IS NOT NULL AND order_qty >= 0 AND unit_price >= 0
  AND unit_price_discount >= 0 AND unit_price_discount < 1
  AND order_id IN (SELECT order_id FROM order_headers)"""

INGEST_CUSTOMERS_SQL = """SELECT * FROM customers
WHERE customer_id IN (SELECT customer_id FROM customers GROUP BY customer_id HAVING count(*) = 1)"""

INGEST_PRODUCT_CATALOGUE_SQL = """SELECT p.*,
       p.subcategory_id IN (SELECT subcategory_id FROM product_subcategories) IS TRUE AS subcategory_known,
       coalesce((SELECT bool_or(s.category_id IN (SELECT category_id FROM product_categories))
                 FROM product_subcategories s WHERE s.subcategory_id = p.subcategory_id), false) AS category_known
FROM products p
WHERE p.product_id IN (SELECT product_id FROM products GROUP BY product_id HAVING count(*) = 1)
  AND coalesce(p.standard_cost, 0) >= 0 AND coalesce(p.list_price, 0) >= 0"""


# ------------------------------------------------------------------ studies (over validated rows)

_CURRENT_VALIDATED = """
valid_headers AS (
    SELECT * FROM order_headers
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL AND subtotal IS NOT NULL
      AND subtotal >= 0 AND coalesce(tax_amt, 0) >= 0 AND coalesce(freight, 0) >= 0
),
orders_now AS (
    SELECT DISTINCT h.* FROM valid_headers h
    WHERE NOT EXISTS (
        SELECT 1 FROM valid_headers n WHERE n.order_id = h.order_id AND n.modified_at > h.modified_at)
),
lines_now AS (
    SELECT DISTINCT * FROM order_details
    WHERE detail_id IS NOT NULL AND order_id IS NOT NULL AND product_id IS NOT NULL AND order_qty IS NOT NULL
      AND unit_price IS NOT NULL AND line_total IS NOT NULL AND order_qty >= 0 AND unit_price >= 0
      AND unit_price_discount >= 0 AND unit_price_discount < 1
      AND order_id IN (SELECT order_id FROM order_headers)
)"""

SALES_PROFITABILITY_STUDY_SQL = LOSS_BY_SUBCATEGORY_SQL.replace(_CURRENT, _CURRENT_VALIDATED, 1)

CUSTOMER_VALUE_STUDY_SQL = (
    "SELECT 'discounted' AS cohort, * FROM (\n"
    + SUBCATEGORY_VALUE_DISCOUNTED_SQL.replace(_CURRENT, _CURRENT_VALIDATED, 1)
    + "\n)\nUNION ALL\nSELECT 'undiscounted' AS cohort, * FROM (\n"
    + SUBCATEGORY_VALUE_UNDISCOUNTED_SQL.replace(_CURRENT, _CURRENT_VALIDATED, 1)
    + "\n)"
)


# Lines of current orders reduced to one row per order, for the channel reports.
_ORDER_SUMMARY = _CURRENT + f""",
order_summary AS (
    SELECT d.order_id, count(*) AS n_lines, sum(d.line_total) AS income,
           sum(CAST(d.line_total - p.standard_cost * d.order_qty AS DECIMAL(38, 6))) AS profit,
           sum(CASE WHEN d.unit_price_discount > 0 THEN d.line_total ELSE 0 END) AS discounted_income,
           count(CASE WHEN d.order_qty <> 0 THEN CASE WHEN {_UNIT_PROFIT} <= 0 THEN 1 END END)
               AS n_loss_lines
    FROM lines_now d LEFT JOIN products p ON p.product_id = d.product_id
    GROUP BY d.order_id
)"""

TERRITORY_PERFORMANCE_SQL = f"""WITH {_ORDER_SUMMARY}
SELECT o.territory_id, CAST(year(o.order_date) AS INTEGER) AS order_year, count(*) AS orders,
       coalesce(sum(s.n_lines), 0) AS lines, sum(s.income) AS income, sum(s.profit) AS profit,
       sum(s.discounted_income) AS discounted_income,
       CASE WHEN sum(s.income) <> 0 THEN CAST(sum(s.discounted_income) AS DOUBLE) / CAST(sum(s.income) AS DOUBLE) END
           AS discount_share
FROM orders_now o LEFT JOIN order_summary s ON s.order_id = o.order_id
GROUP BY 1, 2 ORDER BY 1, 2"""

ONLINE_VS_OFFLINE_MARGIN_SQL = f"""WITH {_ORDER_SUMMARY},
c AS (
    SELECT CAST(year(o.order_date) AS INTEGER) AS order_year, o.online_order, count(*) AS orders,
           coalesce(sum(s.n_lines), 0) AS lines, sum(s.income) AS income, sum(s.profit) AS profit,
           coalesce(sum(s.n_loss_lines), 0) AS loss_lines
    FROM orders_now o LEFT JOIN order_summary s ON s.order_id = o.order_id
    GROUP BY 1, 2
)
SELECT order_year, online_order, orders, lines, income, profit,
       CASE WHEN income <> 0 THEN CAST(profit AS DOUBLE) / CAST(income AS DOUBLE) END AS margin,
       loss_lines,
       CASE WHEN lines <> 0 THEN CAST(loss_lines AS DOUBLE) / lines END AS loss_line_share
FROM c ORDER BY 1, 2"""

CUSTOMER_CHURN_RISK_SQL = f"""WITH {_CURRENT},
days AS (SELECT DISTINCT customer_id, CAST(order_date AS DATE) AS day FROM orders_now),
per_customer AS (
    SELECT customer_id, count(day) AS order_days, min(day) AS first_order_date, max(day) AS last_order_date
    FROM days GROUP BY customer_id HAVING count(day) >= 2
),
as_of AS (SELECT max(day) AS as_of FROM days),
judged AS (
    SELECT c.customer_id, c.order_days, c.first_order_date, c.last_order_date,
           CAST(date_diff('day', c.first_order_date, c.last_order_date) AS DOUBLE) / (c.order_days - 1)
               AS mean_gap_days,
           date_diff('day', c.last_order_date, a.as_of) AS days_since_last
    FROM per_customer c, as_of a
)
SELECT *, CAST(days_since_last AS DOUBLE) / mean_gap_days AS overdue_ratio
FROM judged WHERE days_since_last > 3.0 * mean_gap_days
ORDER BY overdue_ratio DESC, customer_id"""


SEASONAL_PROMOTION_REPORT_SQL = f"""WITH {_PANEL},{_HIERARCHY}
SELECT b.order_year, b.order_month, h.subcategory_id, h.subcategory_name, b.unit_price_discount > 0 AS discounted,
       count(*) AS lines, CAST(sum(b.order_qty) AS BIGINT) AS units,
       CAST(sum(b.line_total) AS DECIMAL(38, 6)) AS income, CAST(sum(b.line_profit) AS DECIMAL(38, 6)) AS profit
FROM panel b LEFT JOIN hierarchy h ON h.product_id = b.product_id
WHERE b.detail_id IS NOT NULL
GROUP BY ALL"""


_TIMELINE = """
entries AS (
    SELECT DISTINCT cost_id, product_id, CAST(start_date AS DATE) AS first_day, CAST(end_date AS DATE) AS last_day,
           standard_cost, modified_at
    FROM product_cost_history
    WHERE standard_cost >= 0 AND (end_date IS NULL OR CAST(end_date AS DATE) >= CAST(start_date AS DATE))
      AND product_id IN (SELECT product_id FROM products)
),
entries_now AS (
    SELECT * FROM entries e
    WHERE NOT EXISTS (SELECT 1 FROM entries n WHERE n.cost_id = e.cost_id AND n.modified_at > e.modified_at)
),
kept AS (
    SELECT * FROM entries_now e
    WHERE NOT EXISTS (SELECT 1 FROM entries_now n
                      WHERE n.product_id = e.product_id AND n.first_day = e.first_day AND n.cost_id > e.cost_id)
),
timeline AS (
    SELECT cost_id, product_id, first_day AS valid_from,
           least(last_day, (SELECT min(n.first_day) - 1 FROM kept n
                            WHERE n.product_id = e.product_id AND n.first_day > e.first_day)) AS valid_to,
           standard_cost
    FROM kept e
)"""

INGEST_PRODUCT_COST_HISTORY_SQL = f"""WITH {_TIMELINE}
SELECT cost_id, product_id, valid_from, CAST(valid_to AS DATE) AS valid_to, standard_cost FROM timeline"""

_UNIT_PROFIT_THEN = _per_unit("d.line_total - d.cost * d.order_qty")

_PRICED = _PANEL + f""",{_TIMELINE},
costed AS (
    SELECT b.*, coalesce(c.standard_cost, b.standard_cost) AS cost
    FROM panel b LEFT JOIN timeline c
      ON c.product_id = b.product_id AND CAST(b.order_date AS DATE) >= c.valid_from
     AND (c.valid_to IS NULL OR CAST(b.order_date AS DATE) <= c.valid_to)
    WHERE b.detail_id IS NOT NULL
),
priced AS (
    SELECT d.*, CASE WHEN d.order_qty <> 0 THEN {_UNIT_PROFIT_THEN} END AS unit_profit_then,
           CAST(d.line_total - d.cost * d.order_qty AS DECIMAL(38, 6)) AS line_profit_then
    FROM costed d
)"""

HISTORICAL_COST_PROFITABILITY_STUDY_SQL = f"""WITH {_PRICED},{_HIERARCHY}
SELECT h.category_id, h.category_name, h.subcategory_id, h.subcategory_name, count(*) AS lines,
       CAST(sum(b.line_total) AS DECIMAL(38, 6)) AS income, CAST(sum(b.line_profit_then) AS DECIMAL(38, 6)) AS profit,
       count(*) FILTER (b.unit_profit_then <= 0) AS loss_lines,
       CAST(sum(b.line_profit) AS DECIMAL(38, 6)) AS current_cost_profit,
       count(*) FILTER (b.unit_profit <= 0) AS current_cost_loss_lines
FROM priced b LEFT JOIN hierarchy h ON h.product_id = b.product_id
GROUP BY ALL"""


def _rounded(total: str, units: str) -> str:
    """A number of millionths / units, rounded half away from zero to 6 places, exactly."""
    return f"""CAST(CAST(CASE WHEN both_years THEN sign({total}) * ((abs({total}) * 2 + {units}) // (2 * {units})) ELSE 0 END
    AS DECIMAL(31, 0)) * 0.000001 AS DECIMAL(38, 6))"""


PROFIT_CHANGE_DRIVERS_SQL = f"""WITH {_PRICED},
sums AS (
    SELECT product_id,
           CAST(coalesce(sum(order_qty) FILTER (order_year = 2012), 0) AS HUGEINT) AS u0,
           CAST(coalesce(sum(order_qty) FILTER (order_year = 2013), 0) AS HUGEINT) AS u1,
           CAST(coalesce(sum(line_total) FILTER (order_year = 2012), 0) * 1000000 AS HUGEINT) AS i0,
           CAST(coalesce(sum(line_total) FILTER (order_year = 2013), 0) * 1000000 AS HUGEINT) AS i1,
           CAST(coalesce(sum(cost * order_qty) FILTER (order_year = 2012), 0) * 1000000 AS HUGEINT) AS c0,
           CAST(coalesce(sum(cost * order_qty) FILTER (order_year = 2013), 0) * 1000000 AS HUGEINT) AS c1
    FROM priced WHERE order_year IN (2012, 2013) AND cost IS NOT NULL GROUP BY product_id
),
judged AS (
    SELECT *, u0 <> 0 AND u1 <> 0 AS both_years,
           CAST(CAST(i1 - c1 - i0 + c0 AS DECIMAL(31, 0)) * 0.000001 AS DECIMAL(38, 6)) AS profit_change
    FROM sums
)
SELECT product_id, CAST(u0 AS BIGINT) AS units_0, CAST(u1 AS BIGINT) AS units_1, profit_change,
       {_rounded("((u1 - u0) * (i0 - c0))", "u0")} AS volume_effect,
       {_rounded("(i1 * u0 - u1 * i0)", "u0")} AS price_effect,
       {_rounded("(u1 * c0 - c1 * u0)", "u0")} AS cost_effect,
       CASE WHEN both_years THEN 0 ELSE profit_change END AS assortment_effect
FROM judged"""


_MONTHS = """
SELECT order_year, order_month, count(DISTINCT order_id) AS orders, count(detail_id) AS lines,
       CAST(sum(line_total) AS DECIMAL(38, 6)) AS income, CAST(sum(line_profit) AS DECIMAL(38, 6)) AS profit
FROM panel GROUP BY order_year, order_month"""

RESTATED_MONTHLY_REPORTS_SQL = f"""WITH now_months AS (WITH {_PANEL} {_MONTHS}),
headers_then AS (SELECT * FROM order_headers WHERE modified_at <= TIMESTAMP '2014-01-01'),
details_then AS (SELECT * FROM order_details WHERE modified_at <= TIMESTAMP '2014-01-01'),
old_months AS (WITH {_PANEL.replace("order_headers", "headers_then").replace("order_details", "details_then")} {_MONTHS})
SELECT order_year, order_month, o.orders AS old_orders, n.orders AS new_orders, o.lines AS old_lines, n.lines AS new_lines,
       o.income AS old_income, n.income AS new_income, o.profit AS old_profit, n.profit AS new_profit
FROM old_months o FULL JOIN now_months n USING (order_year, order_month)
WHERE (o.orders, o.lines, o.income, o.profit) IS DISTINCT FROM (n.orders, n.lines, n.income, n.profit)"""

CUSTOMER_COHORT_TRANSITIONS_SQL = f"""WITH {_CURRENT},
years AS (SELECT DISTINCT CAST(year(order_date) AS INTEGER) AS year FROM orders_now),
panels AS (
    SELECT y.year, o.customer_id, CAST(sum(o.subtotal) AS DOUBLE) AS value,
           CASE WHEN bool_or(EXISTS (SELECT 1 FROM lines_now d WHERE d.order_id = o.order_id AND d.unit_price_discount > 0))
                THEN 'discounted' ELSE 'undiscounted' END AS cohort
    FROM years y JOIN orders_now o ON year(o.order_date) <= y.year
    WHERE o.customer_id IN (SELECT customer_id FROM customers)
    GROUP BY ALL
)
SELECT p.year, coalesce(b.cohort, 'none') AS cohort_before, p.cohort AS cohort_after, count(*) AS customers,
       coalesce(sum(b.value), 0) AS purchase_value_before, sum(p.value) AS purchase_value_after
FROM panels p LEFT JOIN panels b
  ON b.customer_id = p.customer_id AND b.year = (SELECT max(year) FROM years y WHERE y.year < p.year)
GROUP BY ALL"""

FIRST_DISCOUNT_EFFECT_SQL = f"""WITH {_CURRENT},
days AS (SELECT order_id, customer_id, CAST(order_date AS DATE) AS day, subtotal FROM orders_now),
discounts AS (
    SELECT o.customer_id, o.day, d.unit_price_discount AS rate
    FROM days o JOIN lines_now d ON d.order_id = o.order_id WHERE d.unit_price_discount > 0
),
events AS (SELECT customer_id, min(day) AS event FROM discounts GROUP BY customer_id),
observed AS (
    SELECT e.customer_id, e.event,
           (SELECT max(rate) FROM discounts x WHERE x.customer_id = e.customer_id AND x.day = e.event) AS first_discount
    FROM events e
    WHERE e.event - (SELECT min(day) FROM days o WHERE o.customer_id = e.customer_id) >= 180
      AND (SELECT max(day) FROM days) - e.event >= 180
)
SELECT first_discount, count(DISTINCT v.customer_id) AS customers,
       count(o.order_id) FILTER (o.day - event BETWEEN -180 AND -1) AS orders_before,
       count(o.order_id) FILTER (o.day - event BETWEEN 1 AND 180) AS orders_after,
       CAST(coalesce(sum(o.subtotal) FILTER (o.day - event BETWEEN -180 AND -1), 0) AS DECIMAL(38, 4)) AS spend_before,
       CAST(coalesce(sum(o.subtotal) FILTER (o.day - event BETWEEN 1 AND 180), 0) AS DECIMAL(38, 4)) AS spend_after
FROM observed v JOIN days o ON o.customer_id = v.customer_id
GROUP BY first_discount"""

CUSTOMER_SURVIVAL_CURVES_SQL = f"""WITH {_CURRENT},
lives AS (
    SELECT customer_id, CAST(max(CAST(order_date AS DATE)) - min(CAST(order_date AS DATE)) AS INTEGER) AS days,
           (SELECT max(CAST(order_date AS DATE)) FROM orders_now) - max(CAST(order_date AS DATE)) > 180 AS is_lost,
           CASE WHEN customer_id IN (SELECT o.customer_id FROM orders_now o JOIN lines_now d ON d.order_id = o.order_id
                                     WHERE d.unit_price_discount > 0)
                THEN 'discounted' ELSE 'undiscounted' END AS cohort
    FROM orders_now GROUP BY customer_id
),
steps AS (
    SELECT l.cohort, l.days,
           (SELECT count(*) FROM lives r WHERE r.cohort = l.cohort AND r.days >= l.days) AS at_risk, count(*) AS lost
    FROM lives l WHERE l.is_lost GROUP BY l.cohort, l.days
)
SELECT s.cohort, s.days AS life_span_days, s.at_risk, s.lost,
       (SELECT product(1 - e.lost / e.at_risk) FROM steps e WHERE e.cohort = s.cohort AND e.days <= s.days) AS survival
FROM steps s"""

LOSS_LEADER_STUDY_SQL = f"""WITH {_PANEL},
bought AS (
    SELECT p.order_id, p.product_id, p.line_profit, o.customer_id, CAST(o.order_date AS DATE) AS day
    FROM panel p JOIN orders_now o ON o.order_id = p.order_id WHERE p.product_id IS NOT NULL
),
losing AS (
    SELECT product_id, max(product_name) AS product_name, sum(line_profit) AS profit
    FROM panel WHERE product_id IS NOT NULL GROUP BY product_id HAVING sum(line_profit) < 0
),
holding AS (SELECT DISTINCT product_id, order_id FROM bought WHERE product_id IN (SELECT product_id FROM losing)),
won AS (
    SELECT DISTINCT b.product_id, b.customer_id, b.day
    FROM bought b JOIN losing l ON l.product_id = b.product_id
    WHERE b.day = (SELECT min(CAST(o.order_date AS DATE)) FROM orders_now o WHERE o.customer_id = b.customer_id)
),
companions AS (
    SELECT h.product_id, count(DISTINCT h.order_id) AS orders,
           coalesce(sum(b.line_profit) FILTER (WHERE b.product_id <> h.product_id), 0) AS companion_profit
    FROM holding h JOIN bought b ON b.order_id = h.order_id GROUP BY h.product_id
),
returns AS (
    SELECT w.product_id, sum(b.line_profit) AS later_profit
    FROM won w JOIN bought b ON b.customer_id = w.customer_id AND b.day > w.day
    LEFT JOIN holding h ON h.order_id = b.order_id AND h.product_id = w.product_id
    WHERE h.order_id IS NULL GROUP BY w.product_id
)
SELECT l.product_id, l.product_name, l.profit, c.orders, c.companion_profit,
       (SELECT count(*) FROM won w WHERE w.product_id = l.product_id) AS customers_won,
       coalesce(r.later_profit, 0) AS later_profit, l.profit + c.companion_profit + coalesce(r.later_profit, 0) AS total_profit
FROM losing l JOIN companions c ON c.product_id = l.product_id LEFT JOIN returns r ON r.product_id = l.product_id"""

PACKAGE_DEAL_PLAN_SQL = f"""WITH {_CURRENT}, {_HIERARCHY},
items AS (SELECT DISTINCT o.order_id, d.product_id FROM orders_now o JOIN lines_now d ON d.order_id = o.order_id),
baskets AS (SELECT count(DISTINCT order_id) AS n FROM items),
sold AS (SELECT product_id, count(*) AS orders FROM items GROUP BY product_id),
mains AS (SELECT i.* FROM items i JOIN hierarchy h ON h.product_id = i.product_id WHERE h.category_id = 1),
extras AS (SELECT i.* FROM items i JOIN hierarchy h ON h.product_id = i.product_id WHERE h.category_id = 4),
packages AS (
    SELECT m.product_id AS main_id, a.product_id AS extra_1, CAST(NULL AS BIGINT) AS extra_2, count(*) AS orders
    FROM mains m JOIN extras a ON a.order_id = m.order_id GROUP BY ALL
    UNION ALL
    SELECT m.product_id, a.product_id, b.product_id, count(*)
    FROM mains m JOIN extras a ON a.order_id = m.order_id
    JOIN extras b ON b.order_id = m.order_id AND b.product_id > a.product_id GROUP BY ALL
)
SELECT k.main_id, k.extra_1, k.extra_2, k.orders,
       (k.orders / n) / ((sm.orders / n) * (sa.orders / n) * CASE WHEN k.extra_2 IS NULL THEN 1 ELSE sb.orders / n END) AS lift,
       CAST(m.list_price + a.list_price + CASE WHEN k.extra_2 IS NULL THEN 0 ELSE b.list_price END AS DECIMAL(38, 4)) AS list_total,
       1 - 1.10 * (m.standard_cost + a.standard_cost + CASE WHEN k.extra_2 IS NULL THEN 0 ELSE b.standard_cost END)
           / nullif(m.list_price + a.list_price + CASE WHEN k.extra_2 IS NULL THEN 0 ELSE b.list_price END, 0) AS max_discount
FROM packages k CROSS JOIN baskets
JOIN sold sm ON sm.product_id = k.main_id JOIN products m ON m.product_id = k.main_id
JOIN sold sa ON sa.product_id = k.extra_1 JOIN products a ON a.product_id = k.extra_1
LEFT JOIN sold sb ON sb.product_id = k.extra_2 LEFT JOIN products b ON b.product_id = k.extra_2
WHERE k.orders * 1000 >= n"""


def _mean(total: str, days: str) -> str:
    """A total / a number of days, rounded half away from zero to 6 places, exactly."""
    millionths = f"CAST(({total}) * 1000000 AS HUGEINT)"
    return f"""CASE WHEN {days} > 0 THEN CAST(CAST(
    sign({millionths}) * ((abs({millionths}) * 2 + {days}) // (2 * {days})) AS DECIMAL(31, 0)) * 0.000001 AS DECIMAL(38, 6)) END"""


PROMOTION_UPLIFT_STUDY_SQL = f"""WITH {_PANEL},
sold AS (
    SELECT CAST(p.order_date AS DATE) AS day, s.subcategory_id, p.order_qty, p.line_profit, p.unit_price_discount
    FROM panel p LEFT JOIN products s ON s.product_id = p.product_id WHERE p.detail_id IS NOT NULL
),
promotions AS (SELECT day FROM sold GROUP BY day HAVING count(*) FILTER (WHERE unit_price_discount > 0) * 10 >= count(*) * 9),
ordinary AS (
    SELECT CAST(r.day AS DATE) AS day
    FROM (SELECT unnest(generate_series(min(CAST(order_date AS DATE)), max(CAST(order_date AS DATE)), INTERVAL 1 DAY)) AS day
          FROM orders_now) r
    WHERE CAST(r.day AS DATE) NOT IN (SELECT day FROM promotions)
),
near AS (
    SELECT p.day AS promotion_day, o.day, abs(o.day - p.day) BETWEEN 8 AND 28 AS is_baseline
    FROM promotions p JOIN ordinary o ON abs(o.day - p.day) BETWEEN 8 AND 28 OR o.day - p.day BETWEEN 1 AND 7
),
counts AS (
    SELECT p.day, count(n.day) FILTER (WHERE n.is_baseline) AS nb, count(n.day) FILTER (WHERE NOT n.is_baseline) AS na
    FROM promotions p LEFT JOIN near n ON n.promotion_day = p.day GROUP BY p.day
),
per_day AS (
    SELECT day, subcategory_id, sum(order_qty) AS units, coalesce(sum(line_profit), 0) AS profit FROM sold GROUP BY ALL
),
sums AS (
    SELECT c.day, c.nb, c.na, g.subcategory_id,
           coalesce((SELECT sum(s.units) FROM per_day s WHERE s.day = c.day AND s.subcategory_id IS NOT DISTINCT FROM g.subcategory_id), 0) AS u,
           coalesce((SELECT sum(s.profit) FROM per_day s WHERE s.day = c.day AND s.subcategory_id IS NOT DISTINCT FROM g.subcategory_id), 0) AS p,
           coalesce(b.bu, 0) AS bu, coalesce(b.bp, 0) AS bp, coalesce(b.au, 0) AS au, coalesce(b.ap, 0) AS ap
    FROM counts c CROSS JOIN (SELECT DISTINCT subcategory_id FROM sold) g
    LEFT JOIN (
        SELECT n.promotion_day, s.subcategory_id,
               sum(s.units) FILTER (WHERE n.is_baseline) AS bu, sum(s.profit) FILTER (WHERE n.is_baseline) AS bp,
               sum(s.units) FILTER (WHERE NOT n.is_baseline) AS au, sum(s.profit) FILTER (WHERE NOT n.is_baseline) AS ap
        FROM near n JOIN per_day s ON s.day = n.day GROUP BY ALL
    ) b ON b.promotion_day = c.day AND b.subcategory_id IS NOT DISTINCT FROM g.subcategory_id
)
SELECT day AS promotion_day, subcategory_id, CAST(u AS BIGINT) AS units, CAST(p AS DECIMAL(38, 6)) AS profit,
       {_mean("bu", "nb")} AS baseline_units, {_mean("bp", "nb")} AS baseline_profit,
       {_mean("(u + au) * nb - bu * (1 + na)", "nb")} AS net_units, {_mean("(p + ap) * nb - bp * (1 + na)", "nb")} AS net_profit
FROM sums"""


def reference_sql() -> dict[str, str]:
    """Every report's reference SQL, keyed by report name."""
    suffix = "_SQL"
    return {
        name[: -len(suffix)].lower(): value
        for name, value in globals().items()
        if name.endswith(suffix) and not name.startswith("_") and isinstance(value, str)
    }
