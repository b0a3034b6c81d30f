"""Plans for the order export: prepared lines, customer features, spending levels and item lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, isnotnull, isnull, struct

from shoptrail.operators import orders, profiling
from shoptrail.session import run_concurrently, materialize
from shoptrail.sources.outputs import OutputFolder, store_result
from shoptrail.sources.tables import read_table

__all__ = [
    "prepare_orders",
    "customer_features",
    "order_item_lists",
    "order_code_books",
    "order_preview",
    "impute_order_measures",
    "spend_tier_profile",
    "approx_spend_tiers",
    "age_group_spend",
]

PREPARED_LINES = "prepared_order_lines"
CODE_BOOKS = "order_code_books"
CUSTOMER_FEATURES = "customer_features"
ITEM_LISTS = "order_item_lists"


def _read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_orders")


def load_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and materialize numeric features for all customers from the raw order lines."""
    lines_df = _read_order_lines(spark, data_dir)
    code_books_df = materialize(orders.build_code_books(lines_df))
    encoded_df = orders.with_label_codes(
        lines_df, code_books_df, ["gender", "is_returning_customer"]
    )
    return materialize(
        orders.customer_features(orders.with_derived_columns(encoded_df))
    )


def prepare_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write order lines with derived and encoded columns, plus the customer and order tables.

    No rows are dropped. Returns the added columns for every order line, keyed by ``row_no``.
    """
    lines_df = _read_order_lines(spark, data_dir)
    with OutputFolder(spark, output_dir).run("prepare_orders") as run:
        run.write(CODE_BOOKS, orders.build_code_books(lines_df))
        derived_df = orders.with_derived_columns(lines_df)
        run.write(
            PREPARED_LINES, orders.with_encodings(derived_df, run.read(CODE_BOOKS))
        )
        prepared_df = run.read(PREPARED_LINES)

        def write_customer_features() -> None:
            customers_df = materialize(orders.customer_features(prepared_df))
            run.write(CUSTOMER_FEATURES, orders.with_spending_level(customers_df))
            run.report(customers=customers_df.count())

        def write_item_lists() -> None:
            run.write(ITEM_LISTS, orders.collect_order_item_chunks(prepared_df))
            run.report(orders=orders.order_item_lists(run.read(ITEM_LISTS)).count())

        def report_data_quality() -> None:
            metrics_df = prepared_df.agg(
                F.count("*").alias("lines"),
                count_if(isnotnull("order_date") & isnull("year")).alias(
                    "unreadable_dates"
                ),
                struct(*profiling.missing_counts(lines_df)).alias("missing_values"),
            )
            run.report(**metrics_df.first().asDict(recursive=True))

        run_concurrently(
            spark, write_customer_features, write_item_lists, report_data_quality
        )
    return prepared_df.drop(*(name for name in lines_df.columns if name != "row_no"))


def customer_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one feature row per customer, with a spending level based on exact quartiles.

    Raises ``DuplicateQuartilesError`` if the totals cannot be split into four levels.
    """
    customers_df = orders.with_spending_level(
        load_customer_features(spark, data_dir), strict=True
    )
    return store_result(
        "customer_features", CUSTOMER_FEATURES, customers_df, output_dir
    )


def order_item_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the list of product categories for each order, with one entry per order line.

    Very large orders are stored in numbered chunks and reassembled only in the returned DataFrame.
    """
    chunks_df = orders.collect_order_item_chunks(_read_order_lines(spark, data_dir))
    return orders.order_item_lists(
        store_result("order_item_lists", ITEM_LISTS, chunks_df, output_dir)
    )


def order_code_books(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the lookup table for the label codes and payment flags in the prepared order lines."""
    code_books_df = orders.build_code_books(_read_order_lines(spark, data_dir))
    return store_result("order_code_books", CODE_BOOKS, code_books_df, output_dir)


def order_preview(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the first ``count`` rows of the raw order export."""
    return _read_order_lines(spark, data_dir).orderBy("row_no").limit(count)


def impute_order_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line's numeric columns, imputing missing and infinite values with 0."""
    measures_df = _read_order_lines(spark, data_dir).select("row_no", *orders.MEASURES)
    return profiling.impute_zero(measures_df, orders.MEASURES)


def spend_tier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize customers, orders, revenue and rating for each of the four spending levels."""
    return orders.spend_tier_profile(_read_order_lines(spark, data_dir))


def approx_spend_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer totals and spending levels, using approximate quartiles to avoid a sort."""
    totals_df = materialize(orders.customer_totals(_read_order_lines(spark, data_dir)))
    return orders.with_approximate_spending_level(totals_df)


def age_group_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each age group's spending broken down by product category."""
    return orders.age_group_spend(_read_order_lines(spark, data_dir))
