"""DuckDB reference query for the report's headline metrics."""

from shoptrail.plans.behavior_sql import BANDED
from shoptrail.plans.common_sql import BASKETS, CLEAN, LABELLED, SESSIONS
from shoptrail.plans.mining_sql import RULES

HEADLINE_FIGURES = f"""
WITH RECURSIVE {CLEAN}, {SESSIONS}, {LABELLED}, {BANDED}, {BASKETS}, {RULES},
viewed_bands AS (FROM band_totals WHERE views > 0)
SELECT count(*) AS events,
       count(DISTINCT user_id) AS users,
       count(DISTINCT user_session) AS sessions,
       100.0 * count(*) FILTER (event_type = 'purchase')
           / nullif(count(*) FILTER (event_type = 'cart'), 0) AS cart_to_purchase_pct,
       100.0 * count(*) FILTER (isodow(event_time) >= 6) / nullif(count(*), 0) AS weekend_pct,
       (SELECT first(price_range ORDER BY conversion_pct DESC, band_no) FROM viewed_bands)
           AS best_price_range,
       (SELECT first(price_range ORDER BY conversion_pct, band_no) FROM viewed_bands)
           AS worst_price_range,
       (SELECT count(DISTINCT cluster_id) FROM labels) AS clusters,
       (SELECT count(*) FROM itemsets) AS itemsets,
       (SELECT count(*) FROM rules) AS rules,
       (SELECT antecedents_str FROM strongest WHERE position = 1) AS top_antecedents,
       (SELECT consequents_str FROM strongest WHERE position = 1) AS top_consequents,
       (SELECT lift FROM strongest WHERE position = 1) AS top_lift
FROM clean
"""
