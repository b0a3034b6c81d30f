"""DuckDB SQL for the results of ``segments``."""

from shoptrail.plans.common_sql import (
    CLEAN,
    CLEAN_DELIVERED,
    FEATURES,
    FUNNEL_COUNTS,
    LABELLED,
    REVENUE,
    SESSIONS,
)

_SHOP_SEGMENTS = f"WITH {CLEAN}, {SESSIONS}, {LABELLED}"

NEW_SESSION_SCORES = f"""
WITH {CLEAN_DELIVERED}, {SESSIONS}, {LABELLED}
SELECT * FROM labels ANTI JOIN shop_events USING (user_session)
"""

SEGMENT_PROFILES = f"""
{_SHOP_SEGMENTS}
SELECT cluster_id, count(DISTINCT user_session) AS sessions,
       100.0 * count(DISTINCT user_session) / (SELECT count(*) FROM labels) AS share_pct,
       {", ".join(f"avg(x) FILTER (feature = '{name}') AS {name}" for name in FEATURES.split(", "))}
FROM labels JOIN feature_values USING (user_session)
GROUP BY cluster_id
"""

SEGMENT_FEATURE_MEANS = f"""
{_SHOP_SEGMENTS}
SELECT cluster_id, feature, avg(x) AS mean
FROM labels JOIN feature_values USING (user_session)
GROUP BY cluster_id, feature
"""

SEGMENT_FUNNEL = f"""
{_SHOP_SEGMENTS}
SELECT cluster_id, count(*) AS events, count(*) FILTER (event_type = 'purchase') AS purchases,
       {REVENUE} AS revenue, 100.0 * purchases / count(*) AS conversion_pct
FROM clean JOIN labels USING (user_session)
GROUP BY cluster_id
"""

TOP_SPENDING_AUDIENCE = f"""
{_SHOP_SEGMENTS}
SELECT user_id, cluster_id, count(DISTINCT user_session) AS sessions, {REVENUE} AS purchase_amount
FROM clean JOIN labels USING (user_session)
WHERE cluster_id = (
    SELECT cluster_id FROM labelled GROUP BY cluster_id
    ORDER BY avg(purchase_amount) DESC, cluster_id LIMIT 1
)
GROUP BY user_id, cluster_id
"""

SEGMENT_TOP_CATEGORIES = f"""
{_SHOP_SEGMENTS},
totals AS (
    SELECT cluster_id, category_code, {FUNNEL_COUNTS}, {REVENUE} AS revenue
    FROM clean JOIN labels USING (user_session)
    GROUP BY cluster_id, category_code
)
SELECT cluster_id,
       row_number() OVER (PARTITION BY cluster_id ORDER BY views DESC, category_code)::INTEGER
           AS position,
       category_code, views, purchases, revenue
FROM totals
WHERE category_code <> '' AND views > 0
QUALIFY position <= 5
"""

# The sum of (z - y)^2 over a cluster's members y expands to n z^2 - 2 z sum(y) + sum(y^2).
SQUARED_SILHOUETTES = f"""
{_SHOP_SEGMENTS},
scaled AS (
    SELECT user_session, cluster_id, feature, (x - feature_mean) / feature_scale AS z
    FROM feature_values
    JOIN labels USING (user_session) JOIN segment_model USING (cluster_id, feature)
),
moments AS (
    SELECT cluster_id AS other_id, feature, count(*) AS n, sum(z) AS linear, sum(z * z) AS square
    FROM scaled
    GROUP BY cluster_id, feature
),
distances AS (
    SELECT user_session, cluster_id, other_id, n, sum(n * z * z - 2 * z * linear + square) AS summed
    FROM scaled JOIN moments USING (feature)
    GROUP BY ALL
),
scores AS (
    SELECT cluster_id,
           max(summed / nullif(n - 1, 0)) FILTER (other_id = cluster_id) AS a,
           min(summed / n) FILTER (other_id <> cluster_id) AS b,
           CASE WHEN b IS NOT NULL THEN coalesce((b - a) / greatest(a, b), 0) END AS score
    FROM distances
    GROUP BY user_session, cluster_id
)
SELECT cluster_id, count(*) AS sessions, avg(score) AS silhouette,
       (SELECT avg(score) FROM scores) AS overall
FROM scores
GROUP BY cluster_id
"""
