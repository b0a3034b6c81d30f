"""Jobs that build, encode, export and parse category baskets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptrail.functions.text import can_format_list_literal, format_list_literal
from shoptrail.operators import baskets
from shoptrail.plans.common import (
    SESSION_BASKETS,
    load_raw_events,
    load_session_baskets,
)
from shoptrail.session import materialize
from shoptrail.sources.outputs import OutputFolder, store_result
from shoptrail.sources.tables import read_table

__all__ = [
    "session_baskets",
    "item_vocabulary",
    "basket_matrix",
    "export_baskets_csv",
    "parse_saved_baskets",
]


def session_baskets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the sorted, distinct categories of each session with at least two categories."""
    baskets_df = baskets.session_baskets(load_raw_events(spark, data_dir))
    return store_result("session_baskets", SESSION_BASKETS, baskets_df, output_dir)


def item_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each basket category with its matrix column index and basket count."""
    return baskets.item_vocabulary(load_session_baskets(spark, data_dir))


def basket_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the baskets as a sparse boolean matrix, along with its column vocabulary."""
    baskets_df = materialize(load_session_baskets(spark, data_dir))
    vocabulary_df = baskets.item_vocabulary(baskets_df)
    matrix_df = baskets.basket_matrix(baskets_df, vocabulary_df)
    with OutputFolder(spark, output_dir).run("basket_matrix") as run:
        run.write_all(
            {"basket_matrix": matrix_df, "basket_matrix_columns": vocabulary_df}
        )
    return run.read("basket_matrix")


def export_baskets_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the baskets to CSV as list literals, and return the rows read back from the files.

    Baskets with a category that cannot be serialised in a list literal are quarantined instead.
    """
    baskets_df = materialize(load_session_baskets(spark, data_dir))
    categories = col("categories")
    export_df = baskets_df.filter(can_format_list_literal(categories)).select(
        "user_session", format_list_literal(categories).alias("items_text")
    )
    with OutputFolder(spark, output_dir).run("export_baskets_csv") as run:
        run.write(
            "quarantined_baskets",
            baskets_df.filter(~can_format_list_literal(categories)),
        )
        return run.export_csv("baskets_csv", export_df)


def parse_saved_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the list literals in a saved basket file into arrays, dropping malformed rows."""
    return baskets.parse_saved_baskets(read_table(spark, data_dir, "saved_baskets"))
