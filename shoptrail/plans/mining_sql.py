"""DuckDB SQL equivalents of the ``mining`` plans."""

from shoptrail.plans.baskets_sql import SAVED_BASKETS
from shoptrail.plans.common_sql import BASKETS, CLEAN, LABELLED, SESSIONS, baskets_query

# Requires the `baskets` CTE. `n` is the itemset's support count; `total` is the basket count.
ITEMSETS = """members AS (SELECT basket_id, categories, unnest(categories) AS item FROM baskets),
itemsets (itemset, n, total) AS (
    SELECT [item], count(*), (SELECT count(*) FROM baskets)
    FROM members
    GROUP BY item
    HAVING 100 * count(*) >= (SELECT count(*) FROM baskets)
    UNION ALL
    SELECT list_append(itemset, later), count(*), total
    FROM (
        SELECT itemset, total, item, unnest(categories) AS later
        FROM itemsets JOIN members ON item = itemset[-1] AND list_has_all(categories, itemset)
    )
    WHERE later > item
    GROUP BY itemset, later, total
    HAVING 100 * count(*) >= total
)"""

# Requires the `baskets` CTE. Each rule pairs a frequent itemset with one of its frequent proper
# subsets as the antecedent.
RULES = f"""{ITEMSETS},
rules AS (
    SELECT a.itemset AS antecedents, c.itemset AS consequents,
           a.n / s.total AS antecedent_support, c.n / s.total AS consequent_support,
           s.n / s.total AS support, s.n / a.n AS confidence, s.n * s.total / (a.n * c.n) AS lift,
           array_to_string(a.itemset, ', ') AS antecedents_str,
           array_to_string(c.itemset, ', ') AS consequents_str
    FROM itemsets AS s
    JOIN itemsets AS a ON list_has_all(s.itemset, a.itemset)
    JOIN itemsets AS c ON c.itemset = [x FOR x IN s.itemset IF NOT list_contains(a.itemset, x)]
    WHERE s.n * s.total >= a.n * c.n
),
strongest AS (
    SELECT row_number() OVER (ORDER BY lift DESC, antecedents_str, consequents_str)::INTEGER
               AS position,
           antecedents_str, consequents_str, support, confidence, lift
    FROM rules
    QUALIFY position <= 20
)"""

_SESSION_RULES = f"WITH RECURSIVE {BASKETS}, {RULES}"
_RULE_COLUMNS = "antecedents, consequents, support, confidence, lift"

ASSOCIATION_RULES = f"""
{_SESSION_RULES}
SELECT antecedents, consequents, antecedent_support, consequent_support, support, confidence, lift,
       1::DOUBLE AS representativity,
       s - a * c AS leverage,
       coalesce((1 - c) / nullif(1 - confidence, 0), 'inf'::DOUBLE) AS conviction,
       coalesce((s - a * c) / nullif(greatest(s * (1 - a), a * (c - s)), 0), 0) AS zhangs_metric,
       s / (a + c - s) AS jaccard,
       coalesce((confidence - c) / nullif(1 - c, 0), 0) AS certainty,
       (s / a + s / c) / 2 AS kulczynski,
       antecedents_str, consequents_str
FROM (SELECT *, antecedent_support AS a, consequent_support AS c, support AS s FROM rules)
"""

SAVED_BASKET_RULES = (
    f"WITH RECURSIVE {SAVED_BASKETS}, {RULES} SELECT {_RULE_COLUMNS} FROM rules"
)

ORDER_CATEGORY_RULES = f"""
WITH RECURSIVE baskets AS ({baskets_query("shop_orders", "order_id", "product_category")}), {RULES}
SELECT {_RULE_COLUMNS} FROM rules
"""

FREQUENT_ITEMSETS = f"""
WITH RECURSIVE {BASKETS}, {ITEMSETS}
SELECT itemset, n AS baskets, n / total AS support FROM itemsets
"""

TOP_ITEMSETS = f"""
WITH RECURSIVE {BASKETS}, {ITEMSETS}
SELECT row_number() OVER (ORDER BY n DESC, itemset)::INTEGER AS position, itemset,
       n / total AS support
FROM itemsets
QUALIFY position <= 10
"""

PAIR_SUPPORT = f"""
WITH {BASKETS},
members AS (
    SELECT *, count(*) OVER (PARTITION BY item) / (SELECT count(*) FROM baskets) AS share
    FROM (SELECT basket_id, unnest(categories) AS item FROM baskets)
)
SELECT a.item AS item_a, b.item AS item_b, count(*) AS baskets,
       count(*) / (SELECT count(*) FROM baskets) AS support,
       count(*) / (SELECT count(*) FROM baskets) / (a.share * b.share) AS lift
FROM members AS a JOIN members AS b ON a.basket_id = b.basket_id AND a.item < b.item
GROUP BY a.item, b.item, a.share, b.share
"""

TOP_RULES = f"{_SESSION_RULES} SELECT * FROM strongest"

HIGH_CONFIDENCE_RULES = (
    f"{_SESSION_RULES} SELECT {_RULE_COLUMNS} FROM rules WHERE confidence > 0.5"
)

LEADING_CATEGORY_RULES = f"""
{_SESSION_RULES},
leader AS (SELECT item FROM members GROUP BY item ORDER BY count(*) DESC, item LIMIT 1)
SELECT {_RULE_COLUMNS}, item AS category_code,
       CASE WHEN list_contains(antecedents, item) THEN 'antecedents' ELSE 'consequents' END AS side
FROM rules JOIN leader ON list_contains(antecedents || consequents, item)
"""

RULE_GRAPH_NODES = f"""
{_SESSION_RULES}
SELECT node, sum(leaves)::INTEGER AS out_degree, sum(1 - leaves)::INTEGER AS in_degree,
       max(lift) AS max_lift
FROM (
    SELECT antecedents_str AS node, 1 AS leaves, lift FROM strongest
    UNION ALL
    SELECT consequents_str, 0, lift FROM strongest
)
GROUP BY node
"""

CATEGORY_BUNDLES = f"""
{_SESSION_RULES},
links AS (
    SELECT DISTINCT code, unnest(codes) AS linked
    FROM (SELECT antecedents || consequents AS codes, unnest(codes) AS code FROM rules)
),
reach (code, reached) AS (
    FROM links
    UNION
    SELECT reach.code, links.linked FROM reach JOIN links ON links.code = reach.reached
)
SELECT code AS category_code, min(reached) AS bundle, count(*)::INTEGER AS bundle_size
FROM reach
GROUP BY code
"""

RULE_DRIFT = f"""
SELECT antecedents, consequents,
       CASE WHEN earlier.lift IS NULL THEN 'new' WHEN later.lift IS NULL THEN 'gone' ELSE 'kept' END
           AS status,
       earlier.confidence AS old_confidence, earlier.lift AS old_lift,
       later.confidence AS new_confidence, later.lift AS new_lift
FROM ({SAVED_BASKET_RULES}) AS earlier
FULL JOIN ({_SESSION_RULES} FROM rules) AS later USING (antecedents, consequents)
"""

RULES_BY_SEGMENT = f"""
WITH {BASKETS}, {CLEAN}, {SESSIONS}, {LABELLED},
grouped AS (
    SELECT basket_id, categories, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS total
    FROM baskets JOIN labels ON basket_id = user_session
),
members AS (
    SELECT *, count(*) OVER (PARTITION BY cluster_id, item) AS n
    FROM (SELECT basket_id, cluster_id, total, unnest(categories) AS item FROM grouped)
)
SELECT a.cluster_id, a.item AS antecedent, c.item AS consequent, count(*) AS baskets,
       count(*) / a.total AS support, count(*) / a.n AS confidence,
       count(*) * a.total / (a.n * c.n) AS lift
FROM members AS a JOIN members AS c ON a.basket_id = c.basket_id AND a.item <> c.item
GROUP BY a.cluster_id, a.item, c.item, a.total, a.n, c.n
HAVING 100 * count(*) >= a.total AND count(*) * a.total >= a.n * c.n
"""

CATEGORY_RECOMMENDATIONS = f"""
{_SESSION_RULES},
visits AS (
    SELECT user_session, list(DISTINCT category_code) AS seen
    FROM shop_events
    WHERE user_session IS NOT NULL AND category_code <> ''
    GROUP BY user_session
),
fired AS (
    SELECT user_session, unnest(consequents) AS category_code, lift
    FROM visits
    JOIN rules ON list_has_all(seen, antecedents) AND NOT list_has_any(seen, consequents)
)
SELECT user_session, category_code, max(lift) AS lift,
       row_number() OVER (PARTITION BY user_session ORDER BY max(lift) DESC, category_code)::INTEGER
           AS position
FROM fired
GROUP BY user_session, category_code
"""

COUPON_TARGETS = f"""
{_SESSION_RULES}, {CLEAN},
bought AS (SELECT DISTINCT user_id, category_code FROM clean WHERE event_type = 'purchase'),
offers AS (
    SELECT user_id, consequents[1] AS category_code, antecedents[1] AS bought_code, confidence, lift
    FROM bought JOIN rules ON antecedents = [bought.category_code] AND len(consequents) = 1
)
SELECT * FROM offers ANTI JOIN bought USING (user_id, category_code)
QUALIFY row_number() OVER (
    PARTITION BY user_id, category_code ORDER BY confidence DESC, bought_code
) = 1
"""

COPURCHASED_PRODUCTS = f"""
WITH {CLEAN},
bought AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS buyers
    FROM (SELECT DISTINCT user_session, product_id FROM clean WHERE event_type = 'purchase')
)
SELECT a.product_id, b.product_id AS other_product_id, count(*) AS sessions,
       count(*) / a.buyers AS confidence,
       confidence / (b.buyers / (SELECT count(DISTINCT user_session) FROM bought)) AS lift,
       row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id)::INTEGER
           AS position
FROM bought AS a
JOIN bought AS b ON a.user_session = b.user_session AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.buyers, b.buyers
"""

RECOMMENDATION_SCORES = f"""
WITH RECURSIVE {SAVED_BASKETS}, {RULES},
trials AS (
    SELECT basket_id, hidden, [x FOR x IN categories IF x <> hidden] AS known
    FROM (SELECT *, unnest(categories) AS hidden
          FROM ({baskets_query("shop_events", "user_session", "category_code")}))
),
offers AS (
    SELECT 'rules' AS strategy, basket_id, hidden, unnest(consequents) AS item, lift AS merit
    FROM trials
    JOIN rules ON list_has_all(known, antecedents) AND NOT list_has_any(known, consequents)
    UNION ALL
    SELECT 'popular', basket_id, hidden, item, n
    FROM trials
    JOIN (SELECT item, count(*) AS n FROM members GROUP BY item) ON NOT list_contains(known, item)
),
ranks AS (
    SELECT strategy, basket_id, hidden, true AS is_served,
           list_position(list(item ORDER BY merit DESC, item), hidden) AS rank
    FROM (SELECT strategy, basket_id, hidden, item, max(merit) AS merit FROM offers GROUP BY ALL)
    GROUP BY strategy, basket_id, hidden
)
SELECT strategy, hidden AS category_code, count(*) AS trials, count(is_served) AS served,
       count(*) FILTER (rank = 1) AS hits_at_1, count(*) FILTER (rank <= 5) AS hits_at_5,
       avg(coalesce(1 / rank, 0)) AS mean_reciprocal_rank
FROM (SELECT *, unnest(['rules', 'popular']) AS strategy FROM trials)
LEFT JOIN ranks USING (strategy, basket_id, hidden)
GROUP BY strategy, hidden
"""
