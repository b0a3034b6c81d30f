"""Shared DuckDB SQL expressions and common table expressions (CTEs)."""

EVENT_VALUES = "event_type, product_id, category_id, category_code, brand, price, user_id, user_session"
FEATURES = (
    "event_count, unique_products, cart_count, purchase_count, session_duration_min, "
    "purchase_amount, unique_categories"
)

IS_COMPLETE = """(
    event_time IS NOT NULL AND event_type IS NOT NULL AND product_id IS NOT NULL
    AND category_id IS NOT NULL AND category_code IS NOT NULL AND brand IS NOT NULL
    AND price IS NOT NULL AND NOT isnan(price) AND user_id IS NOT NULL AND user_session IS NOT NULL
)"""

# A timestamp is valid if it round-trips through parsing and formatting unchanged.
HAS_READABLE_TIME = """coalesce(
    strftime(try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC'), '%Y-%m-%d %H:%M:%S UTC')
        = event_time AND length(event_time) = 23 AND event_time >= '0001',
    false
)"""

FUNNEL_COUNTS = """
    count(*) FILTER (event_type = 'view') AS views,
    count(*) FILTER (event_type = 'cart') AS carts,
    count(*) FILTER (event_type = 'purchase') AS purchases"""

REVENUE = "coalesce(sum(price) FILTER (event_type = 'purchase'), 0)"

TIME_COLUMNS = """
    day(event_time)::INTEGER AS day,
    hour(event_time)::INTEGER AS hour,
    (isodow(event_time) - 1)::INTEGER AS weekday,
    isodow(event_time) >= 6 AS is_weekend,
    hour(event_time) NOT BETWEEN 7 AND 16 AS at_night,
    hour(event_time) BETWEEN 7 AND 16 AS during_the_day"""

CART_BEFORE_PURCHASE = """coalesce(
    min(event_time) FILTER (event_type = 'cart') < min(event_time) FILTER (event_type = 'purchase'),
    false
)"""


def clean_events_query(table: str) -> str:
    """Return a query for the valid, deduplicated events in ``table``."""
    return f"""
    SELECT DISTINCT try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') AS event_time, {EVENT_VALUES}
    FROM (FROM {table} WHERE {IS_COMPLETE} AND {HAS_READABLE_TIME})"""


CLEAN = f"clean AS ({clean_events_query('shop_events')})"
CLEAN_DELIVERED = f"clean AS ({clean_events_query('event_deliveries')})"

# Requires the `clean` CTE.
SESSIONS = f"""sessions AS (
    SELECT user_session,
           count(*) AS event_count,
           count(DISTINCT product_id) AS unique_products,
           bool_or(event_type = 'purchase') AS has_purchase,
           count(*) FILTER (event_type = 'cart') AS cart_count,
           count(*) FILTER (event_type = 'purchase') AS purchase_count,
           date_diff('second', min(event_time), max(event_time)) / 60 AS session_duration_min,
           {REVENUE} AS purchase_amount,
           {CART_BEFORE_PURCHASE} AS cart_to_purchase,
           count(DISTINCT category_code) AS unique_categories
    FROM clean
    GROUP BY user_session
)"""

# Requires the `sessions` CTE. One row per session and feature; non-finite values become 0.
FEATURE_VALUES = f"""feature_values AS (
    SELECT user_session, feature, CASE WHEN isfinite(x) THEN x ELSE 0 END AS x
    FROM (UNPIVOT sessions ON {FEATURES} INTO NAME feature VALUE x)
)"""

# Requires the `sessions` CTE. Defines `labels` (each session's nearest cluster) and `labelled`
# (sessions joined to their labels).
LABELLED = f"""{FEATURE_VALUES},
labels AS (
    SELECT user_session, cluster_id,
           sqrt(sum(((x - feature_mean) / feature_scale - centre) ** 2 ORDER BY feature))
               AS distance
    FROM feature_values JOIN segment_model USING (feature)
    GROUP BY user_session, cluster_id
    QUALIFY row_number() OVER (PARTITION BY user_session ORDER BY distance, cluster_id) = 1
),
labelled AS (FROM sessions JOIN labels USING (user_session))"""


def baskets_query(table: str, key: str, category_column: str) -> str:
    """Return a query that groups ``table`` by ``key`` into (basket_id, categories) baskets."""
    return f"""
    SELECT {key} AS basket_id, list_sort(list(DISTINCT {category_column})) AS categories
    FROM {table}
    WHERE {key} IS NOT NULL AND {category_column} <> ''
    GROUP BY {key}
    HAVING count(DISTINCT {category_column}) > 1"""


BASKETS = (
    f"baskets AS ({baskets_query('shop_events', 'user_session', 'category_code')})"
)
