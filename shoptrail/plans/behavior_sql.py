"""DuckDB reference queries for ``behavior``."""

from shoptrail.plans.common_sql import CLEAN, FUNNEL_COUNTS, REVENUE, SESSIONS

# Requires the `clean` CTE; defines `bands`, `banded` (events with a price band) and `band_totals`.
BANDED = f"""bands (band_no, price_range, low, high) AS (
    VALUES (1, '0-50', 0, 50::DOUBLE), (2, '50-100', 50, 100), (3, '100-200', 100, 200),
           (4, '200-500', 200, 500), (5, '500-1000', 500, 1000), (6, '1000-5000', 1000, 5000),
           (7, '5000+', 5000, 'inf'::DOUBLE)
),
banded AS (FROM clean JOIN bands ON price >= low AND price < high),
band_totals AS (
    SELECT price_range, band_no, count(event_type) AS events, {FUNNEL_COUNTS},
           100.0 * purchases / nullif(views, 0) AS conversion_pct
    FROM bands LEFT JOIN banded USING (price_range, band_no)
    GROUP BY price_range, band_no
)"""

_RANKINGS = """rankings AS (
    SELECT ranking,
           row_number() OVER (PARTITION BY ranking ORDER BY measure DESC, category_code)::INTEGER
               AS position,
           category_code, measure
    FROM (
        SELECT event_type || 's' AS ranking, category_code, count(*)::DOUBLE AS measure
        FROM clean WHERE event_type IN ('view', 'purchase') GROUP BY ALL
        UNION ALL
        SELECT 'revenue', category_code, round(sum(price), 2)
        FROM clean WHERE event_type = 'purchase' GROUP BY ALL
    )
    WHERE category_code <> ''
)"""

BEHAVIOR_SUMMARY = f"""
WITH {CLEAN}, {_RANKINGS},
hours AS (SELECT hour(event_time)::INTEGER AS h, count(*) AS n FROM clean GROUP BY h),
leaders AS (SELECT ranking, category_code AS code FROM rankings WHERE position = 1)
SELECT count(*) AS events,
       count(DISTINCT user_id) AS users,
       count(DISTINCT user_session) AS sessions,
       count(DISTINCT nullif(category_code, '')) AS categories,
       {FUNNEL_COUNTS},
       coalesce(100.0 * carts / nullif(views, 0), 0) AS cart_pct,
       coalesce(100.0 * purchases / nullif(views, 0), 0) AS purchase_pct,
       (SELECT h FROM hours ORDER BY n DESC, h LIMIT 1) AS peak_hour,
       (SELECT max(n) FROM hours) AS peak_events,
       (SELECT h FROM hours ORDER BY n, h LIMIT 1) AS low_hour,
       (SELECT min(n) FROM hours) AS low_events,
       (SELECT code FROM leaders WHERE ranking = 'views') AS top_viewed,
       (SELECT code FROM leaders WHERE ranking = 'purchases') AS top_purchased,
       (SELECT code FROM leaders WHERE ranking = 'revenue') AS top_revenue
FROM clean
"""

FUNNEL = f"""
WITH {CLEAN}, totals AS (SELECT {FUNNEL_COUNTS} FROM clean)
SELECT 'view' AS stage, views AS events, 100::DOUBLE AS pct_of_views,
       NULL::DOUBLE AS pct_of_previous
FROM totals
UNION ALL
SELECT 'cart', carts, coalesce(100.0 * carts / nullif(views, 0), 0),
       100.0 * carts / nullif(views, 0)
FROM totals
UNION ALL
SELECT 'purchase', purchases, coalesce(100.0 * purchases / nullif(views, 0), 0),
       100.0 * purchases / nullif(carts, 0)
FROM totals
"""

EVENT_TYPE_COUNTS = (
    f"WITH {CLEAN} SELECT event_type, count(*) AS events FROM clean GROUP BY ALL"
)

HOURLY_ACTIVITY = f"""
WITH {CLEAN}
SELECT hour(event_time)::INTEGER AS hour, hour(event_time) NOT BETWEEN 7 AND 16 AS at_night,
       count(*) AS events, {FUNNEL_COUNTS}
FROM clean
GROUP BY ALL
"""

WEEKDAY_ACTIVITY = f"""
WITH {CLEAN}
SELECT (isodow(event_time) - 1)::INTEGER AS weekday,
       ['周一', '周二', '周三', '周四', '周五', '周六', '周日'][isodow(event_time)] AS weekday_name,
       count(*) AS events
FROM clean
GROUP BY ALL
"""

WEEKEND_SPLIT = f"""
WITH {CLEAN}
SELECT isodow(event_time) >= 6 AS is_weekend, count(*) AS events,
       100.0 * count(*) / (SELECT count(*) FROM clean) AS share_pct
FROM clean
GROUP BY is_weekend
"""

ACTIVITY_EXTREMES = f"""
WITH {CLEAN}, {BANDED},
candidates (dimension, k, label, measure) AS (
    SELECT 'hour', hour(event_time), hour(event_time)::VARCHAR, count(*)::DOUBLE
    FROM clean GROUP BY ALL
    UNION ALL
    SELECT 'weekday', isodow(event_time), (isodow(event_time) - 1)::VARCHAR, count(*)
    FROM clean GROUP BY ALL
    UNION ALL
    SELECT 'price_range', band_no, price_range, conversion_pct FROM band_totals WHERE views > 0
)
SELECT dimension, 'highest' AS extreme, label, measure FROM candidates
QUALIFY row_number() OVER (PARTITION BY dimension ORDER BY measure DESC, k) = 1
UNION ALL
SELECT dimension, 'lowest', label, measure FROM candidates
QUALIFY row_number() OVER (PARTITION BY dimension ORDER BY measure, k) = 1
"""

TOP_CATEGORIES = (
    f"WITH {CLEAN}, {_RANKINGS} SELECT * FROM rankings WHERE position <= 15"
)

CATEGORY_CONVERSION = f"""
WITH {CLEAN},
totals AS (SELECT category_code, {FUNNEL_COUNTS} FROM clean WHERE category_code <> '' GROUP BY ALL)
SELECT *, 100.0 * purchases / nullif(views, 0) AS conversion_pct,
       row_number() OVER (ORDER BY views DESC, category_code)::INTEGER AS view_rank,
       view_rank <= 15 AS is_top
FROM totals
"""

PRICE_BAND_CONVERSION = f"WITH {CLEAN}, {BANDED} SELECT * FROM band_totals"

CATEGORY_PRICE_CONVERSION = f"""
WITH {CLEAN}, {BANDED},
cells AS (
    SELECT category_code, price_range, {FUNNEL_COUNTS}, {REVENUE} AS revenue
    FROM banded
    WHERE category_code <> '' AND event_type IN ('view', 'purchase')
    GROUP BY ALL
)
SELECT * EXCLUDE (carts), 100.0 * purchases / nullif(views, 0) AS conversion_pct,
       100 * sum(purchases) OVER category / nullif(sum(views) OVER category, 0)
           AS category_conversion_pct
FROM cells
WINDOW category AS (PARTITION BY category_code)
"""

DAILY_SESSION_FUNNEL = f"""
WITH {CLEAN}, {SESSIONS},
starts AS (SELECT user_session, min(event_time)::DATE AS start_date FROM clean GROUP BY ALL)
SELECT start_date, count(*) AS sessions,
       count(*) FILTER (cart_count > 0) AS with_cart,
       count(*) FILTER (has_purchase) AS with_purchase,
       count(*) FILTER (cart_to_purchase) AS cart_to_purchase,
       count(*) FILTER (cart_count > 0 AND purchase_count = 0) AS abandoned,
       sum(purchase_amount) AS revenue
FROM sessions JOIN starts USING (user_session)
GROUP BY start_date
"""

DATA_SCALE = f"""
WITH {CLEAN}
SELECT count(*) AS events,
       count(DISTINCT user_id) AS users,
       count(DISTINCT user_session) AS sessions,
       count(DISTINCT product_id) AS products,
       count(DISTINCT nullif(category_code, '')) AS categories
FROM clean
"""
