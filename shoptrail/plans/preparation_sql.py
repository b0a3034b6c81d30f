"""DuckDB reference queries for the ``preparation`` jobs."""

from shoptrail.plans.common_sql import (
    BASKETS,
    CART_BEFORE_PURCHASE,
    CLEAN,
    EVENT_VALUES,
    IS_COMPLETE,
    REVENUE,
    SESSIONS,
    TIME_COLUMNS,
)

PREPARED_EVENTS = f"WITH {CLEAN} SELECT *, {TIME_COLUMNS} FROM clean"

PURCHASE_RECORDS = f"""
WITH {CLEAN}
SELECT product_id, category_code, user_session FROM clean WHERE event_type = 'purchase'
"""

SESSION_FEATURES = f"WITH {CLEAN}, {SESSIONS} SELECT * FROM sessions"

USER_FEATURES = f"""
WITH {CLEAN},
converted AS (
    SELECT user_id, user_session, {CART_BEFORE_PURCHASE} AS converted
    FROM clean
    GROUP BY user_id, user_session
)
SELECT user_id,
       count(DISTINCT user_session) AS sessions,
       count(*) AS event_count,
       count(DISTINCT product_id) AS unique_products,
       count(DISTINCT category_code) AS unique_categories,
       count(*) FILTER (event_type = 'cart') AS cart_count,
       count(*) FILTER (event_type = 'purchase') AS purchase_count,
       {REVENUE} AS purchase_amount,
       min(event_time) AS first_seen,
       max(event_time) AS last_seen,
       count(DISTINCT user_session) FILTER (converted.converted) AS cart_to_purchase_sessions
FROM clean JOIN converted USING (user_id, user_session)
GROUP BY user_id
"""


def _column_profile_query(table: str) -> str:
    return f"""
    SELECT table_name, column_name, column_index::INTEGER AS position,
           CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                ELSE lower(data_type) END AS data_type,
           (SELECT count(*) FROM {table}) AS row_count,
           (count(*) OVER ())::INTEGER AS column_count,
           tally.nulls + CASE data_type WHEN 'DOUBLE' THEN tally.nans ELSE 0 END AS missing
    FROM duckdb_columns()
    JOIN (
        UNPIVOT (
            SELECT struct_pack(
                nulls := count(*) - count(COLUMNS(*)),
                nans := count(CASE WHEN COLUMNS(*)::VARCHAR IN ('nan', '-nan') THEN 1 END)
            )
            FROM {table}
        ) ON COLUMNS(*) INTO NAME column_name VALUE tally
    ) USING (column_name)
    WHERE table_name = '{table}'"""


COLUMN_PROFILE = f"{_column_profile_query('shop_events')} UNION ALL {_column_profile_query('shop_orders')}"

CLEANING_AUDIT = f"""
WITH {CLEAN}, {BASKETS}, complete AS (FROM shop_events WHERE {IS_COMPLETE})
SELECT 'raw' AS stage, count(*) AS row_count FROM shop_events
UNION ALL SELECT 'complete', count(*) FROM complete
UNION ALL SELECT 'distinct', count(*) FROM (SELECT DISTINCT * FROM complete)
UNION ALL SELECT 'clean', count(*) FROM clean
UNION ALL SELECT 'with_category', count(*) FROM shop_events WHERE category_code <> ''
UNION ALL SELECT 'baskets', count(*) FROM baskets
"""

STRIDED_EVENT_SAMPLE = f"""
WITH {CLEAN}
SELECT row_number() OVER (ORDER BY event_time, {EVENT_VALUES}) - 1 AS position, *
FROM clean
QUALIFY position < 30000 AND position % 5000 = 0
"""
