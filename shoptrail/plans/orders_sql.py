"""DuckDB SQL equivalents of the ``orders`` plans."""

from shoptrail.operators.orders import MEASURES


def _finite_or_null_sql(column: str) -> str:
    return f"CASE WHEN isfinite({column}::DOUBLE) THEN {column} END"


def _label_code_sql(column: str) -> str:
    rank = f"dense_rank() OVER (ORDER BY {column} NULLS LAST)"
    return f"CASE WHEN {column} IS NOT NULL THEN ({rank} - 1)::INTEGER END"


_LINES = f"""finite_lines AS (
    SELECT * REPLACE ({", ".join(f"{_finite_or_null_sql(name)} AS {name}" for name in MEASURES)}),
           CASE WHEN strftime(try_strptime(order_date, '%Y-%m-%d'), '%Y-%m-%d') = order_date
                     AND length(order_date) = 10 AND order_date >= '0001'
                THEN try_strptime(order_date, '%Y-%m-%d') END AS ordered_on
    FROM shop_orders
),
lines AS (
    SELECT *,
           (isodow(ordered_on) >= 6)::INTEGER AS is_weekend,
           CASE WHEN age BETWEEN 0 AND 17 THEN '<18' WHEN age BETWEEN 18 AND 24 THEN '18-24'
                WHEN age BETWEEN 25 AND 34 THEN '25-34' WHEN age BETWEEN 35 AND 44 THEN '35-44'
                WHEN age BETWEEN 45 AND 59 THEN '45-59' WHEN age BETWEEN 60 AND 99 THEN '60+'
           END AS age_group,
           CASE WHEN discount_amount + unit_price + quantity IS NULL THEN 0
                WHEN unit_price * quantity = 0 THEN (discount_amount > 0)::DOUBLE
                ELSE least(1, greatest(0, discount_amount / (unit_price * quantity)))
           END AS discount_rate,
           coalesce(pages_viewed / nullif(session_duration_minutes, 0), 0) AS pages_per_minute,
           {_label_code_sql("gender")} AS gender_code,
           {_label_code_sql("is_returning_customer")} AS returning_code,
           {_label_code_sql("device_type")} AS device_code
    FROM finite_lines
)"""

_LEVELS = """totals AS (
    SELECT customer_id, round(coalesce(sum(total_amount), 0), 2) AS total
    FROM lines
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
),
levels AS (
    SELECT *, CASE WHEN total <= (SELECT quantile_cont(total, 0.25) FROM totals) THEN 'Low'
                   WHEN total <= (SELECT quantile_cont(total, 0.5) FROM totals) THEN 'Medium'
                   WHEN total <= (SELECT quantile_cont(total, 0.75) FROM totals) THEN 'High'
                   ELSE 'Very High' END AS spending_level
    FROM totals
)"""

PREPARED_ORDER_LINES = f"""
WITH {_LINES},
with_methods AS (
    SELECT *, (SELECT list_sort(list_distinct(list(payment_method))) FROM shop_orders) AS methods
    FROM lines
)
SELECT row_no, year(ordered_on)::INTEGER AS year, month(ordered_on)::INTEGER AS month,
       day(ordered_on)::INTEGER AS day, (isodow(ordered_on) - 1)::INTEGER AS weekday, is_weekend,
       age_group, total_amount / nullif(quantity, 0) AS avg_price_per_unit, discount_rate,
       pages_per_minute, gender_code, returning_code, device_code,
       [method IS NOT DISTINCT FROM payment_method FOR method IN methods] AS payment_flags
FROM with_methods
"""

CUSTOMER_FEATURES = f"""
WITH {_LINES}, {_LEVELS}
SELECT customer_id, total AS total_amount,
       any_value(age ORDER BY row_no) AS age,
       any_value(gender_code ORDER BY row_no) AS gender_code,
       avg(session_duration_minutes) AS session_duration_minutes,
       avg(pages_viewed) AS pages_viewed,
       any_value(returning_code ORDER BY row_no) AS returning_code,
       avg(delivery_time_days) AS delivery_time_days,
       avg(customer_rating) AS customer_rating,
       avg(discount_rate) AS discount_rate,
       avg(pages_per_minute) AS pages_per_minute,
       avg(is_weekend) AS weekend_share,
       spending_level
FROM lines JOIN levels USING (customer_id)
GROUP BY customer_id, total, spending_level
"""

ORDER_ITEM_LISTS = """
SELECT order_id, list(product_category ORDER BY row_no) AS item_categories
FROM shop_orders
WHERE order_id IS NOT NULL
GROUP BY order_id
"""

CODE_BOOKS = """
SELECT column_name, label,
       (row_number() OVER (PARTITION BY column_name ORDER BY label) - 1)::INTEGER AS code,
       CASE column_name WHEN 'payment_method' THEN 'Payment_' || label END AS flag_name,
       count(*) AS line_count
FROM (
    UNPIVOT (
        SELECT gender, is_returning_customer::VARCHAR AS is_returning_customer, device_type,
               payment_method
        FROM shop_orders
    ) ON COLUMNS(*) INTO NAME column_name VALUE label
)
GROUP BY column_name, label
"""

ORDER_PREVIEW = "SELECT * FROM shop_orders ORDER BY row_no LIMIT 5"

IMPUTED_MEASURES = f"""
SELECT row_no,
       {", ".join(f"coalesce({_finite_or_null_sql(name)}, 0)::DOUBLE AS {name}" for name in MEASURES)},
       {" + ".join(f"({_finite_or_null_sql('line.' + name)} IS NULL)::INTEGER" for name in MEASURES)}
           AS replaced
FROM shop_orders AS line
"""

SPEND_TIER_PROFILE = f"""
WITH {_LINES}, {_LEVELS},
by_line AS (
    SELECT spending_level, count(DISTINCT order_id) AS orders, avg(customer_rating) AS mean_rating
    FROM lines JOIN levels USING (customer_id)
    GROUP BY spending_level
)
SELECT spending_level, count(*) AS customers, orders, sum(total) AS revenue,
       min(total) AS min_total, max(total) AS max_total, mean_rating
FROM levels JOIN by_line USING (spending_level)
GROUP BY ALL
"""

AGE_GROUP_SPEND = f"""
WITH {_LINES},
cells AS (
    SELECT age_group, product_category, count(*) AS line_count,
           count(DISTINCT customer_id) AS customers, coalesce(sum(total_amount), 0) AS revenue
    FROM lines
    WHERE age_group IS NOT NULL AND product_category IS NOT NULL
    GROUP BY age_group, product_category
)
SELECT *, 100 * revenue / nullif(sum(revenue) OVER (PARTITION BY age_group), 0) AS revenue_pct
FROM cells
"""
