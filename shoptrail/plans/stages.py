"""Resumable end-to-end pipeline, from raw events to the report."""

import logging
from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from shoptrail.plans import common
from shoptrail.plans.behavior import analyze_behavior
from shoptrail.plans.mining import mine_association_rules
from shoptrail.plans.preparation import prepare_events
from shoptrail.plans.report import write_report
from shoptrail.plans.segmentation import segment_sessions
from shoptrail.session import run_concurrently
from shoptrail.sources.outputs import OutputFolder

__all__ = ["run_all_stages"]

logger = logging.getLogger(__name__)


class Stage(NamedTuple):
    """A pipeline stage: its name in the run log, its job, and its upstream tables."""

    name: str
    job: Callable[[SparkSession, str, str], DataFrame]
    reads: tuple[str, ...]

    def is_finished(self, folder: OutputFolder, data_dir: str) -> bool:
        """Return whether the stage has completed on its current inputs.

        Stages that read the input directory use its path as their run label.
        """
        is_current = folder.has_run_since(self.name, *self.reads)
        return is_current and folder.last_run(self.name).label in (None, data_dir)

    def resume(self, spark: SparkSession, data_dir: str, output_dir: str) -> None:
        """Run the stage unless it is already up to date."""
        if self.is_finished(OutputFolder(spark, output_dir), data_dir):
            logger.info("%s has finished before and is skipped", self.name)
        else:
            self.job(spark, data_dir, output_dir)


# Stages depend only on the outputs of earlier groups, so stages within a group run concurrently.
STAGE_GROUPS = (
    (Stage("prepare_events", prepare_events, (common.INGESTED_EVENTS,)),),
    (
        Stage(
            "mine_association_rules", mine_association_rules, (common.PREPARED_EVENTS,)
        ),
        Stage("analyze_behavior", analyze_behavior, (common.PREPARED_EVENTS,)),
        Stage("segment_sessions", segment_sessions, (common.SESSION_FEATURES,)),
    ),
    (
        Stage(
            "write_report",
            lambda spark, _, output_dir: write_report(spark, output_dir),
            (common.PREPARED_EVENTS, common.FITTED_PROFILES, common.ASSOCIATION_RULES),
        ),
    ),
)

MAIN_OUTPUTS = (
    common.PREPARED_EVENTS,
    common.PURCHASE_RECORDS,
    common.SESSION_FEATURES,
    common.SESSION_SEGMENTS,
    common.SESSION_BASKETS,
    common.FREQUENT_ITEMSETS,
    common.ASSOCIATION_RULES,
)


def run_all_stages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run preparation, behaviour analysis, segmentation, rule mining and the report.

    Stages already completed in ``output_dir`` are skipped, so rerunning resumes an interrupted
    pipeline. If deliveries have been merged there, all outputs are refreshed to include them.
    Returns the stored row count of each main output.
    """
    path = OutputFolder(spark, output_dir).path
    for group in STAGE_GROUPS:
        run_concurrently(
            spark, *(partial(stage.resume, spark, data_dir, path) for stage in group)
        )
        derived_tables = common.PURCHASE_RECORDS, common.SESSION_FEATURES
        common.refresh_derived_tables(OutputFolder(spark, path), *derived_tables)
    folder = OutputFolder(spark, path)
    count_dfs = (
        folder.read(name).agg(
            lit(name).alias("output_name"), count("*").alias("row_count")
        )
        for name in MAIN_OUTPUTS
    )
    return reduce(DataFrame.union, count_dfs)
