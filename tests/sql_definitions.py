"""Map each job to the reference SQL query that defines its expected result."""

from shoptrail.plans import (
    baskets,
    baskets_sql,
    behavior,
    behavior_sql,
    chats,
    chats_sql,
    deliveries,
    deliveries_sql,
    mining,
    mining_sql,
    orders,
    orders_sql,
    preparation,
    preparation_sql,
    publishing,
    publishing_sql,
    report,
    report_sql,
    segmentation,
    segmentation_sql,
    segments,
    segments_sql,
)
from shoptrail.streaming import baskets as live_baskets
from shoptrail.streaming import chats as live_chats
from shoptrail.streaming import events as live_events
from shoptrail.streaming import results_sql

SQL_BY_JOB = {
    preparation.prepare_events: preparation_sql.PREPARED_EVENTS,
    preparation.purchase_records: preparation_sql.PURCHASE_RECORDS,
    preparation.session_features: preparation_sql.SESSION_FEATURES,
    preparation.user_features: preparation_sql.USER_FEATURES,
    preparation.column_profile: preparation_sql.COLUMN_PROFILE,
    preparation.cleaning_audit: preparation_sql.CLEANING_AUDIT,
    preparation.strided_event_sample: preparation_sql.STRIDED_EVENT_SAMPLE,
    deliveries.merge_event_deliveries: deliveries_sql.DELIVERY_LOG,
    deliveries.upsert_session_features: deliveries_sql.CURRENT_SESSION_FEATURES,
    deliveries.refresh_daily_funnel: deliveries_sql.CURRENT_DAILY_FUNNEL,
    behavior.analyze_behavior: behavior_sql.BEHAVIOR_SUMMARY,
    behavior.funnel: behavior_sql.FUNNEL,
    behavior.event_type_counts: behavior_sql.EVENT_TYPE_COUNTS,
    behavior.hourly_activity: behavior_sql.HOURLY_ACTIVITY,
    behavior.weekday_activity: behavior_sql.WEEKDAY_ACTIVITY,
    behavior.weekend_split: behavior_sql.WEEKEND_SPLIT,
    behavior.activity_extremes: behavior_sql.ACTIVITY_EXTREMES,
    behavior.top_categories: behavior_sql.TOP_CATEGORIES,
    behavior.category_conversion: behavior_sql.CATEGORY_CONVERSION,
    behavior.price_band_conversion: behavior_sql.PRICE_BAND_CONVERSION,
    behavior.category_price_conversion: behavior_sql.CATEGORY_PRICE_CONVERSION,
    behavior.daily_session_funnel: behavior_sql.DAILY_SESSION_FUNNEL,
    behavior.data_scale: behavior_sql.DATA_SCALE,
    orders.prepare_orders: orders_sql.PREPARED_ORDER_LINES,
    orders.customer_features: orders_sql.CUSTOMER_FEATURES,
    orders.order_item_lists: orders_sql.ORDER_ITEM_LISTS,
    orders.order_code_books: orders_sql.CODE_BOOKS,
    orders.order_preview: orders_sql.ORDER_PREVIEW,
    orders.impute_order_measures: orders_sql.IMPUTED_MEASURES,
    orders.spend_tier_profile: orders_sql.SPEND_TIER_PROFILE,
    orders.age_group_spend: orders_sql.AGE_GROUP_SPEND,
    baskets.session_baskets: baskets_sql.SESSION_BASKETS,
    baskets.item_vocabulary: baskets_sql.ITEM_VOCABULARY,
    baskets.basket_matrix: baskets_sql.BASKET_MATRIX,
    baskets.export_baskets_csv: baskets_sql.BASKETS_AS_LIST_TEXT,
    baskets.parse_saved_baskets: baskets_sql.PARSED_SAVED_BASKETS,
    mining.mine_association_rules: mining_sql.ASSOCIATION_RULES,
    mining.remine_saved_baskets: mining_sql.SAVED_BASKET_RULES,
    mining.order_category_rules: mining_sql.ORDER_CATEGORY_RULES,
    mining.frequent_itemsets: mining_sql.FREQUENT_ITEMSETS,
    mining.top_itemsets: mining_sql.TOP_ITEMSETS,
    mining.pair_support: mining_sql.PAIR_SUPPORT,
    mining.top_rules: mining_sql.TOP_RULES,
    mining.high_confidence_rules: mining_sql.HIGH_CONFIDENCE_RULES,
    mining.rules_for_category: mining_sql.LEADING_CATEGORY_RULES,
    mining.rule_graph_nodes: mining_sql.RULE_GRAPH_NODES,
    mining.category_bundles: mining_sql.CATEGORY_BUNDLES,
    mining.rule_drift: mining_sql.RULE_DRIFT,
    mining.rules_by_segment: mining_sql.RULES_BY_SEGMENT,
    mining.recommend_categories: mining_sql.CATEGORY_RECOMMENDATIONS,
    mining.evaluate_recommendations: mining_sql.RECOMMENDATION_SCORES,
    mining.coupon_targets: mining_sql.COUPON_TARGETS,
    mining.copurchased_products: mining_sql.COPURCHASED_PRODUCTS,
    segmentation.describe_session_features: segmentation_sql.SESSION_FEATURE_DESCRIPTION,
    segmentation.standardize_sessions: segmentation_sql.STANDARDIZED_SESSIONS,
    segmentation.scaler_check: segmentation_sql.SCALER_CHECK,
    segments.score_new_sessions: segments_sql.NEW_SESSION_SCORES,
    segments.segment_profiles: segments_sql.SEGMENT_PROFILES,
    segments.segment_feature_means: segments_sql.SEGMENT_FEATURE_MEANS,
    segments.segment_funnel: segments_sql.SEGMENT_FUNNEL,
    segments.target_segment_users: segments_sql.TOP_SPENDING_AUDIENCE,
    segments.segment_top_categories: segments_sql.SEGMENT_TOP_CATEGORIES,
    segments.silhouette_squared: segments_sql.SQUARED_SILHOUETTES,
    report.analysis_report: report_sql.HEADLINE_FIGURES,
    publishing.publish_results: publishing_sql.PUBLISHED_FIGURES,
    chats.validate_chat_ids: chats_sql.CHAT_ID_VALIDATION,
    chats.normalize_messages: chats_sql.NORMALIZED_MESSAGES,
    chats.normalize_attachments: chats_sql.NORMALIZED_ATTACHMENTS,
    chats.prepare_chat_requests: chats_sql.VALIDATED_REQUESTS,
    chats.pack_file_context: chats_sql.PACKED_FILE_CONTEXT,
    chats.document_excerpt: chats_sql.DOCUMENT_EXCERPTS,
    live_events.stream_prepare_events: results_sql.DELIVERED_EVENTS,
    live_events.stream_hourly_funnel: results_sql.HOURLY_FUNNEL,
    live_events.stream_top_categories: results_sql.DAILY_TOP_CATEGORIES,
    live_events.stream_session_features: results_sql.DELIVERED_SESSION_FEATURES,
    live_events.stream_segment_scoring: results_sql.DELIVERED_SESSION_SEGMENTS,
    live_baskets.stream_pair_support: results_sql.FREQUENT_PAIRS,
    live_chats.stream_chat_saves: results_sql.CHAT_SUMMARIES,
}
