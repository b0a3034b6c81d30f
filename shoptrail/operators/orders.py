"""Order lines: derived columns, encodings, and the customer and order tables built from them."""

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_insert,
    array_repeat,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    dayofmonth,
    flatten,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    month,
    percentile_approx,
    signum,
    sort_array,
    struct,
    try_divide,
    weekday,
    when,
    year,
)

from shoptrail.functions import times
from shoptrail.functions.bands import AGE_GROUPS, spending_level
from shoptrail.functions.numbers import (
    finite_or_null,
    finite_or_zero,
    money_sum,
    percentage,
)
from shoptrail.operators.joins import fits_broadcast, join_lookup
from shoptrail.operators.ranking import (
    QUANTILE_ACCURACY,
    QUARTILES,
    exact_quantiles,
    with_position_in_group,
)
from shoptrail.operators.skew import KeySample
from shoptrail.session import materialize

logger = logging.getLogger(__name__)

# Maps each categorical column to its label-encoded column. The last one is one-hot encoded.
CODE_NAMES = {
    "gender": "gender_code",
    "is_returning_customer": "returning_code",
    "device_type": "device_code",
    "payment_method": "payment_code",
}
FLAGGED_COLUMN = "payment_method"
FLAG_PREFIX = "Payment_"

# Hot-key orders are split into chunks that each span this many row numbers.
ROWS_PER_CHUNK = 20_000

MEASURES = (
    "age",
    "unit_price",
    "quantity",
    "discount_amount",
    "total_amount",
    "session_duration_minutes",
    "pages_viewed",
    "delivery_time_days",
    "customer_rating",
)

CUSTOMER_FEATURES = (
    "total_amount",
    "age",
    "gender_code",
    "session_duration_minutes",
    "pages_viewed",
    "returning_code",
    "delivery_time_days",
    "customer_rating",
    "discount_rate",
    "pages_per_minute",
    "weekend_share",
)


class DuplicateQuartilesError(ValueError):
    """Raised when duplicate quartiles prevent binning customers into four spending levels."""


def _discount_rate() -> Column:
    discount = finite_or_null(col("discount_amount"))
    list_price = finite_or_null(col("unit_price")) * col("quantity")
    rate = when(list_price == 0, signum(discount)).otherwise(
        try_divide(discount, list_price)
    )
    return least(greatest(rate, lit(0.0)), lit(1.0))


def with_derived_columns(lines: DataFrame) -> DataFrame:
    """Add date parts, the age group and three ratios. NaN and infinities count as missing."""
    date = times.parse_date(col("order_date"))
    minutes = finite_or_null(col("session_duration_minutes"))
    return lines.withColumns(
        {
            "year": year(date),
            "month": month(date),
            "day": dayofmonth(date),
            "weekday": weekday(date),
            "is_weekend": times.is_weekend(weekday(date)).cast("int"),
            "age_group": AGE_GROUPS.label(col("age")),
            "avg_price_per_unit": try_divide(
                finite_or_null(col("total_amount")), "quantity"
            ),
            "discount_rate": _discount_rate(),
            "pages_per_minute": finite_or_zero(try_divide("pages_viewed", minutes)),
        }
    )


def build_code_books(lines: DataFrame) -> DataFrame:
    """Build a lookup of each categorical column's labels, indexed from 0 in code-point order."""
    columns = list(CODE_NAMES)
    label_counts = (
        lines.select(*(col(name).cast("string") for name in columns))
        .unpivot([], columns, "column_name", "label")
        .filter(col("label").isNotNull())
        .groupBy("column_name", "label")
        .agg(count("*").alias("line_count"))
    )
    flag_name = concat(lit(FLAG_PREFIX), "label")
    return with_position_in_group(label_counts, "column_name", ["label"]).select(
        "column_name",
        "label",
        (col("position") - 1).cast("int").alias("code"),
        when(col("column_name") == FLAGGED_COLUMN, flag_name).alias("flag_name"),
        "line_count",
    )


def with_label_codes(
    lines: DataFrame, code_books: DataFrame, columns: Iterable[str]
) -> DataFrame:
    """Label-encode ``columns`` by joining to the persisted ``code_books``."""
    can_broadcast = fits_broadcast(code_books)
    for column in columns:
        code_book = code_books.filter(col("column_name") == column).select(
            "label", col("code").alias(CODE_NAMES[column])
        )
        labelled_df = lines.withColumn("label", col(column).cast("string"))
        lines = join_lookup(
            labelled_df, code_book, ["label"], "left", can_broadcast
        ).drop("label")
    return lines


def with_encodings(lines: DataFrame, code_books: DataFrame) -> DataFrame:
    """Add the label codes and the one-hot ``payment_flags``.

    The flags are a single array in code book order. Separate columns could collide, because labels
    are case-sensitive and column names are not.
    """
    num_methods = code_books.filter(col("column_name") == FLAGGED_COLUMN).count()
    encoded_df = with_label_codes(lines, code_books, CODE_NAMES)
    false_flags = array_repeat(lit(False), num_methods - 1)
    flags = coalesce(
        array_insert(false_flags, col("payment_code") + 1, True),
        array_repeat(lit(False), num_methods),
    )
    return encoded_df.withColumn("payment_flags", flags).drop("payment_code")


def _drop_null_customers(lines: DataFrame) -> DataFrame:
    return lines.filter(col("customer_id").isNotNull())


def _total_spent() -> Column:
    return F.round(money_sum(finite_or_null(col("total_amount"))), 2).alias(
        "total_amount"
    )


def customer_totals(lines: DataFrame) -> DataFrame:
    """Return the total spend per customer, rounded to the cent."""
    return _drop_null_customers(lines).groupBy("customer_id").agg(_total_spent())


def customer_features(enriched_lines: DataFrame) -> DataFrame:
    """Aggregate order lines with derived columns and label codes into one row per customer.

    Attributes can differ between a customer's lines; the first non-null in export order is used.
    """

    def first_non_null(name: str) -> Column:
        return min_by(name, when(isnotnull(name), col("row_no"))).alias(name)

    def finite_mean(name: str) -> Column:
        return avg(finite_or_null(col(name))).alias(name)

    by_customer = _drop_null_customers(enriched_lines).groupBy("customer_id")
    return by_customer.agg(
        _total_spent(),
        first_non_null("age"),
        first_non_null("gender_code"),
        finite_mean("session_duration_minutes"),
        finite_mean("pages_viewed"),
        first_non_null("returning_code"),
        finite_mean("delivery_time_days"),
        finite_mean("customer_rating"),
        finite_mean("discount_rate"),
        finite_mean("pages_per_minute"),
        avg("is_weekend").alias("weekend_share"),
    )


def _with_levels(customers: DataFrame, bin_edges: Sequence[float | None]) -> DataFrame:
    return customers.withColumn(
        "spending_level", spending_level(col("total_amount"), bin_edges)
    )


def with_spending_level(customers: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``spending_level`` to materialized ``customers`` by exact ``total_amount`` quartiles.

    Duplicate quartiles leave a level empty. This raises if ``strict`` and otherwise logs a warning.
    """
    bin_edges = exact_quantiles(customers, ["total_amount"])["total_amount"]
    if None not in bin_edges and len(set(bin_edges)) < len(bin_edges):
        message = f"two quartiles of the customers' totals are equal: {bin_edges}"
        if strict:
            raise DuplicateQuartilesError(message)
        logger.warning(message)
    return _with_levels(customers, bin_edges)


def with_approximate_spending_level(customers: DataFrame) -> DataFrame:
    """Like ``with_spending_level``, but estimate the quartiles with a sketch to avoid a sort."""
    approx_quartiles = percentile_approx("total_amount", QUARTILES, QUANTILE_ACCURACY)
    return _with_levels(customers, customers.agg(approx_quartiles).first()[0] or [])


def spend_tier_profile(lines: DataFrame) -> DataFrame:
    """Return the customer count, order count, revenue and mean rating per spending level."""
    rating_aggs = F.sum("customer_rating").alias("stars"), count(
        "customer_rating"
    ).alias("ratings")
    valid_lines = _drop_null_customers(lines)
    customers = with_spending_level(
        materialize(
            valid_lines.groupBy("customer_id").agg(_total_spent(), *rating_aggs)
        )
    )
    orders = join_lookup(
        valid_lines.select("customer_id", "order_id").distinct(),
        customers.select("customer_id", "spending_level"),
        ["customer_id"],
    )
    # After the union, only order rows have an order_id and only customer rows have the measures.
    by_level = customers.unionByName(orders, allowMissingColumns=True).groupBy(
        "spending_level"
    )
    return by_level.agg(
        count("total_amount").alias("customers"),
        count_distinct("order_id").alias("orders"),
        money_sum(col("total_amount")).alias("revenue"),
        F.min("total_amount").alias("min_total"),
        F.max("total_amount").alias("max_total"),
        try_divide(F.sum("stars"), F.sum("ratings")).alias("mean_rating"),
    )


def age_group_spend(lines: DataFrame) -> DataFrame:
    """Return revenue by age group and product category, with its share of the group's total."""
    category_totals = materialize(
        lines.withColumn("age_group", AGE_GROUPS.label(col("age")))
        .dropna(subset=["age_group", "product_category"])
        .groupBy("age_group", "product_category")
        .agg(
            count("*").alias("line_count"),
            count_distinct("customer_id").alias("customers"),
            money_sum(finite_or_null(col("total_amount"))).alias("revenue"),
        )
    )
    # Safe to broadcast: there are only six age groups.
    group_totals = category_totals.groupBy("age_group").agg(
        money_sum(col("revenue")).alias("group_revenue")
    )
    revenue_pct = percentage(col("revenue"), col("group_revenue")).alias("revenue_pct")
    return category_totals.join(broadcast(group_totals), "age_group").select(
        *category_totals.columns, revenue_pct
    )


def collect_order_item_chunks(
    lines: DataFrame, rows_per_stretch: int = ROWS_PER_CHUNK
) -> DataFrame:
    """Collect each order's product categories in export order, preserving duplicates and nulls.

    A regular order produces one row with a null ``part_no``. A hot-key order produces one row per
    chunk of the export, with increasing ``part_no``, so no task or row holds the entire order.
    """
    valid_lines = lines.filter(col("order_id").isNotNull())
    is_hot_key = KeySample.take(valid_lines, "order_id").is_hot
    part_no = when(is_hot_key, floor(col("row_no") / rows_per_stretch)).alias("part_no")
    item_categories = _collect_list_ordered_by("row_no", "product_category").alias(
        "item_categories"
    )
    return valid_lines.groupBy("order_id", part_no).agg(item_categories)


def order_item_lists(chunks: DataFrame) -> DataFrame:
    """Merge persisted chunks into one row per order. Only hot-key orders are shuffled."""
    unchunked_orders = chunks.filter(isnull("part_no")).drop("part_no")
    merged_items = flatten(_collect_list_ordered_by("part_no", "item_categories"))
    return unchunked_orders.union(
        chunks.dropna(subset="part_no").groupBy("order_id").agg(merged_items)
    )


def _collect_list_ordered_by(sort_column: str, value_column: str) -> Column:
    return sort_array(collect_list(struct(sort_column, value_column)))[value_column]
