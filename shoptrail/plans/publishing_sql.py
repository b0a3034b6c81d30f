"""DuckDB reference query for the metrics returned by the ``publishing`` job."""

from shoptrail.plans.behavior_sql import TOP_CATEGORIES
from shoptrail.plans.common_sql import FEATURES
from shoptrail.plans.mining_sql import ASSOCIATION_RULES, FREQUENT_ITEMSETS
from shoptrail.plans.preparation_sql import SESSION_FEATURES

PUBLISHED_FIGURES = f"""
SELECT 'frequent_itemsets' AS output_name,
       row_number() OVER (ORDER BY baskets DESC, itemset) AS position,
       array_to_string(itemset, ', ') AS label, support AS value
FROM ({FREQUENT_ITEMSETS})
UNION ALL
SELECT 'association_rules',
       row_number() OVER (ORDER BY lift DESC, antecedents_str, consequents_str),
       antecedents_str || ' -> ' || consequents_str, lift
FROM ({ASSOCIATION_RULES})
UNION ALL
SELECT 'cluster_profiles', place, string_split('{FEATURES}', ', ')[place], avg([{FEATURES}][place])
FROM ({SESSION_FEATURES}), range(1, 8) AS places(place)
GROUP BY place
UNION ALL
SELECT 'index', list_position(['views', 'purchases', 'revenue'], ranking), category_code, measure
FROM ({TOP_CATEGORIES})
WHERE position = 1
"""
