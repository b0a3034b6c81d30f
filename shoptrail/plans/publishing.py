"""Publish the analysis results as CSV, the format that both users and the assistant read."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    col,
    concat_ws,
    desc,
    inline,
    isnotnull,
    lit,
    struct,
)

from shoptrail.operators import rules
from shoptrail.operators.ranking import with_position
from shoptrail.operators.sessions import CLUSTERING_FEATURES
from shoptrail.plans.common import ASSOCIATION_RULES, FITTED_PROFILES, FREQUENT_ITEMSETS
from shoptrail.plans.report import (
    REPORT_CATEGORIES,
    TEXT,
    render_markdown_table,
    render_ranking_tables,
)
from shoptrail.plans.stages import run_all_stages
from shoptrail.sources.outputs import OutputFolder, Run

__all__ = ["publish_results"]

_OUTPUT_DESCRIPTIONS = {
    "cluster_profiles": "The size and mean features of each fitted segment",
    "frequent_itemsets": "The frequent sets of categories, the most frequent first",
    "association_rules": "The rules with their twelve metrics, the strongest first",
}
_RANKINGS = ["views", "purchases", "revenue"]


def publish_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the fitted profiles, itemsets and rules as CSV, and write an ``index.md``.

    First runs any analysis stages that have not run on this input. Returns the key metric of each
    itemset, rule and feature, read back from the exported files, and the top categories.
    """
    path = OutputFolder(spark, output_dir).path
    run_all_stages(spark, data_dir, path)
    folder = OutputFolder(spark, path)
    top_categories = folder.read("top_categories").filter(
        col("position") <= REPORT_CATEGORIES
    )
    with folder.run("publish_results", data_dir) as run:
        exports = zip(_OUTPUT_DESCRIPTIONS, _build_export_tables(folder))
        profiles, itemsets, rules_df = (
            run.export_csv(f"published_{name}", df) for name, df in exports
        )
        run.write_document("index.md", _render_index(run, top_categories.collect()))

    ranking_position = array_position(lit(_RANKINGS), col("ranking"))
    top_per_ranking = top_categories.filter(col("position") == 1).withColumn(
        "position", ranking_position
    )
    metric_dfs = (
        _select_figures(itemsets, "frequent_itemsets", "itemset", "support"),
        _select_figures(
            rules_df, "association_rules", concat_ws(" -> ", *rules.SIDE_TEXTS), "lift"
        ),
        _select_figures(
            _overall_means(profiles), "cluster_profiles", "feature", "mean"
        ),
        _select_figures(top_per_ranking, "index", "category_code", "measure"),
    )
    return reduce(DataFrame.union, metric_dfs)


def _build_export_tables(folder: OutputFolder) -> list[DataFrame]:
    """Build the tables in ``_OUTPUT_DESCRIPTIONS``, sorted for export and without array columns."""
    itemsets = with_position(
        folder.read(FREQUENT_ITEMSETS), [desc("baskets"), "itemset"]
    )
    rules_df = with_position(folder.read(ASSOCIATION_RULES), rules.rule_sort_order())
    return [
        folder.read(FITTED_PROFILES).drop("share_pct").orderBy("cluster_id"),
        itemsets.select(
            "position", array_join("itemset", ", ").alias("itemset"), "support"
        ),
        rules_df.select("position", *rules.SIDE_TEXTS, *rules.METRICS),
    ]


def _overall_means(profiles: DataFrame) -> DataFrame:
    weighted_means = (
        struct(
            lit(position).alias("position"),
            lit(name).alias("feature"),
            (F.sum(col(name) * col("sessions")) / F.sum("sessions")).alias("mean"),
        )
        for position, name in enumerate(CLUSTERING_FEATURES, start=1)
    )
    aggregated = profiles.agg(array(*weighted_means).alias("means"))
    return aggregated.select(inline("means")).filter(isnotnull("mean"))


def _select_figures(
    df: DataFrame, output: str, label: Column | str, value_col: str
) -> DataFrame:
    metrics = df.select(lit(output), col("position").cast("bigint"), label, value_col)
    return metrics.toDF("output_name", "position", "label", "value")


def _render_index(run: Run, top_categories: list[Row]) -> str:
    exports = [
        {
            "content": description,
            "folder": run.folder.location(f"published_{name}", run.record),
        }
        for name, description in _OUTPUT_DESCRIPTIONS.items()
    ]
    blocks = [
        "# Published results",
        render_markdown_table(
            exports, content=("Content", TEXT), folder=("CSV files", TEXT)
        ),
        "## Leading categories",
        *render_ranking_tables(top_categories),
    ]
    return "\n\n".join(blocks) + "\n"
