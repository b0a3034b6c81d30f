"""DuckDB SQL equivalents of the ``deliveries`` plans, computed in full, not incrementally."""

from shoptrail.plans.common_sql import (
    EVENT_VALUES,
    FUNNEL_COUNTS,
    HAS_READABLE_TIME,
    IS_COMPLETE,
    REVENUE,
    SESSIONS,
)

# All clean events. `brought_by` is the first delivery date, or null for events in `shop_events`.
_ALL_CLEAN = f"""clean AS (
    SELECT strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') AS event_time, {EVENT_VALUES},
           CASE WHEN count(*) = count(delivery_date) THEN min(delivery_date) END AS brought_by
    FROM (
        FROM (FROM shop_events UNION ALL BY NAME FROM event_deliveries)
        WHERE {IS_COMPLETE} AND {HAS_READABLE_TIME}
    )
    GROUP BY event_time, {EVENT_VALUES}
)"""

DELIVERY_LOG = f"""
WITH {_ALL_CLEAN},
counts AS (
    SELECT delivery_date, count(*) AS rows_read,
           count(*) FILTER (NOT ({IS_COMPLETE} AND {HAS_READABLE_TIME})) AS rejected,
           (SELECT count(*) FROM clean WHERE brought_by = delivery_date) AS inserted,
           (SELECT count(*) FROM clean WHERE brought_by IS NULL OR brought_by <= delivery_date)
               AS stored_rows
    FROM event_deliveries
    GROUP BY delivery_date
)
SELECT delivery_date, rows_read, rejected, rows_read - rejected - inserted AS duplicates, inserted,
       stored_rows
FROM counts
"""

CURRENT_SESSION_FEATURES = f"""
WITH {_ALL_CLEAN}, {SESSIONS},
outcomes AS (
    SELECT user_session,
           CASE count(brought_by) WHEN 0 THEN 'unchanged' WHEN count(*) THEN 'inserted'
                ELSE 'updated' END AS outcome
    FROM clean
    GROUP BY user_session
)
SELECT * FROM sessions JOIN outcomes USING (user_session)
"""

CURRENT_DAILY_FUNNEL = f"""
WITH {_ALL_CLEAN}
SELECT event_time::DATE AS event_date, count(*) AS events, {FUNNEL_COUNTS}, {REVENUE} AS revenue,
       count(DISTINCT user_id) AS users, max(brought_by) AS last_revised
FROM clean
GROUP BY event_date
"""
