"""DuckDB reference queries for ``baskets``."""

from shoptrail.plans.common_sql import BASKETS

# A list literal is valid if replacing quoted codes with placeholders leaves a comma-separated list.
SAVED_BASKETS = r"""baskets AS (
    SELECT user_session AS basket_id,
           list_sort(list_distinct(
               [code[2:-2] FOR code IN regexp_extract_all(items_text, $$'[^'\\]*'|"[^"\\]*"$$)]
           )) AS categories
    FROM saved_baskets
    WHERE NOT contains(items_text, '\') AND regexp_full_match(
        regexp_replace(items_text, $$'[^']*'|"[^"]*"$$, '\\', 'g'), $$\[ *(\\ *(, *\\ *)*)?\]$$
    )
)"""

_VOCABULARY = """cells AS (SELECT basket_id, unnest(categories) AS category_code FROM baskets),
vocabulary AS (
    SELECT category_code, (row_number() OVER (ORDER BY category_code) - 1)::INTEGER AS item_index,
           count(*) AS baskets
    FROM cells
    GROUP BY category_code
)"""

SESSION_BASKETS = (
    f"WITH {BASKETS} SELECT basket_id AS user_session, categories FROM baskets"
)

ITEM_VOCABULARY = f"WITH {BASKETS}, {_VOCABULARY} SELECT * FROM vocabulary"

BASKET_MATRIX = f"""
WITH {BASKETS}, {_VOCABULARY}
SELECT basket_id AS user_session, (SELECT count(*)::INTEGER FROM vocabulary) AS width,
       list(item_index ORDER BY item_index) AS item_indexes
FROM cells JOIN vocabulary USING (category_code)
GROUP BY basket_id
"""

BASKETS_AS_LIST_TEXT = rf"""
WITH {BASKETS}, cells AS (SELECT basket_id, unnest(categories) AS code FROM baskets)
SELECT basket_id AS user_session,
       '[' || string_agg(
           CASE WHEN contains(code, $$'$$) THEN '"' || code || '"' ELSE $$'$$ || code || $$'$$ END,
           ', ' ORDER BY code
       ) || ']' AS items_text
FROM cells
GROUP BY basket_id
HAVING NOT bool_or(contains(code, '\') OR (contains(code, $$'$$) AND contains(code, '"')))
"""

PARSED_SAVED_BASKETS = f"""
WITH {SAVED_BASKETS} SELECT basket_id AS user_session, categories FROM baskets
"""
