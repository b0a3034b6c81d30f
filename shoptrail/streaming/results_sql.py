"""DuckDB SQL for the expected output of each streaming job after all input is processed."""

from shoptrail.plans.chats_sql import CHAT_ID_VALIDATION, IS_USABLE
from shoptrail.plans.common_sql import (
    CLEAN,
    CLEAN_DELIVERED,
    FUNNEL_COUNTS,
    LABELLED,
    REVENUE,
    SESSIONS,
    TIME_COLUMNS,
)
from shoptrail.plans.mining_sql import PAIR_SUPPORT

DELIVERED_EVENTS = f"WITH {CLEAN_DELIVERED} SELECT *, {TIME_COLUMNS} FROM clean"

HOURLY_FUNNEL = f"""
WITH {CLEAN}
SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS events, {FUNNEL_COUNTS},
       {REVENUE} AS revenue, 100.0 * purchases / nullif(views, 0) AS conversion_pct
FROM clean
GROUP BY hour_start
"""

DAILY_TOP_CATEGORIES = f"""
WITH {CLEAN},
totals AS (
    SELECT event_time::DATE AS event_date, category_code, {FUNNEL_COUNTS}, {REVENUE} AS revenue
    FROM clean
    GROUP BY event_date, category_code
)
SELECT event_date,
       row_number() OVER (PARTITION BY event_date ORDER BY views DESC, category_code)::INTEGER
           AS position,
       category_code, views, purchases, revenue
FROM totals
WHERE category_code <> '' AND views > 0
QUALIFY position <= 5
"""

DELIVERED_SESSION_FEATURES = (
    f"WITH {CLEAN_DELIVERED}, {SESSIONS} SELECT * FROM sessions"
)

DELIVERED_SESSION_SEGMENTS = f"""
WITH {CLEAN_DELIVERED}, {SESSIONS}, {LABELLED}
SELECT user_session, event_count, cluster_id, distance FROM labelled
"""

FREQUENT_PAIRS = f"SELECT * FROM ({PAIR_SUPPORT}) WHERE support >= 0.01"

CHAT_SUMMARIES = f"""
WITH saves AS (
    SELECT chat_saves.*,
           CASE WHEN is_valid THEN chat_id
                ELSE strftime(make_timestamp(epoch_us(received_at)), 'history_%Y%m%d_%H%M%S_%f')
           END AS chat_id,
           strftime(make_timestamp(epoch_us(received_at)), '%Y-%m-%d %H:%M:%S') AS received,
           row_number() OVER (ORDER BY received_at, save_id) AS turn
    FROM chat_saves JOIN ({CHAT_ID_VALIDATION}) USING (save_id)
)
SELECT chat_id, count(*) AS saves,
       first(coalesce(nullif(created_at, ''), received) ORDER BY turn) AS created_at,
       max(received) AS updated_at,
       coalesce(any_value(nullif(model, '') ORDER BY turn DESC), 'helper-large') AS model,
       coalesce(any_value(len([m FOR m IN messages IF {IS_USABLE}]) ORDER BY turn DESC), 0)::INTEGER
           AS message_count
FROM saves
GROUP BY chat_id
"""
