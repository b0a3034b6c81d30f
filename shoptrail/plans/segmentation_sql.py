"""DuckDB reference queries for the ``segmentation`` jobs that need no model training."""

from shoptrail.plans.common_sql import CLEAN, FEATURE_VALUES, FEATURES, SESSIONS

_SCALED = f"""{CLEAN}, {SESSIONS}, {FEATURE_VALUES},
scaler AS (
    SELECT feature, avg(x) AS feature_mean,
           CASE WHEN count(DISTINCT x) > 1 THEN stddev_pop(x) ELSE 1 END AS feature_scale
    FROM feature_values
    GROUP BY feature
),
scaled AS (
    SELECT *, (x - feature_mean) / feature_scale AS z
    FROM feature_values JOIN scaler USING (feature)
)"""

SESSION_FEATURE_DESCRIPTION = f"""
WITH {CLEAN}, {SESSIONS}, {FEATURE_VALUES}
SELECT feature, count(x) AS sessions, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS minimum,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
       max(x) AS maximum
FROM (SELECT unnest(string_split('{FEATURES}', ', ')) AS feature)
LEFT JOIN feature_values USING (feature)
GROUP BY feature
"""

STANDARDIZED_SESSIONS = f"""
WITH {_SCALED}
SELECT * FROM (PIVOT scaled ON feature IN ({FEATURES}) USING max(z) GROUP BY user_session)
"""

SCALER_CHECK = f"""
WITH {_SCALED}
SELECT feature, feature_mean, feature_scale, round(avg(z), 4) + 0.0 AS scaled_mean,
       round(stddev_pop(z), 4) AS scaled_std
FROM scaled
GROUP BY feature, feature_mean, feature_scale
"""
