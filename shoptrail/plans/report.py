"""Generate the Markdown report on behaviour, segments and association rules.

Spark aggregates the stored tables, so only the few dozen report rows are collected to the driver.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import count

from shoptrail.functions.times import WEEKDAY_NAMES
from shoptrail.operators import behavior, rules, segments
from shoptrail.operators.sessions import CLUSTERING_FEATURES
from shoptrail.plans.behavior import build_event_aggregates
from shoptrail.plans.common import (
    ACTIVITY_CUBE,
    ASSOCIATION_RULES,
    DATA_SCALE,
    FITTED_PROFILES,
    FREQUENT_ITEMSETS,
    PREPARED_EVENTS,
    STORED_MODEL_PROFILES,
    ensure_prepared_events,
    is_derived_from,
)
from shoptrail.plans.mining import mine_association_rules
from shoptrail.plans.segments import segment_profiles
from shoptrail.session import run_concurrently, materialize, create_small_dataframe
from shoptrail.sources.outputs import OutputFolder

__all__ = ["analysis_report", "write_report"]

REPORT_CATEGORIES = 5
REPORT_RULES = 10

# Format strings for each type of value in the report.
TEXT, COUNT, AMOUNT = "{}", "{:,.0f}", "{:,.2f}"
RATE = "{:.2f}%"
SHARE = "{:.1f}%"
METRIC = "{:.4f}"

_HEADLINE_SCHEMA = (
    "events bigint, users bigint, sessions bigint, cart_to_purchase_pct double, "
    "weekend_pct double, best_price_range string, worst_price_range string, clusters bigint, "
    "itemsets bigint, rules bigint, top_antecedents string, top_consequents string, top_lift double"
)

Findings = Mapping[str, list[Row]]


def analysis_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the report using the stored model's segments, and return its headline metrics.

    First builds any required tables that the output folder does not have for this input.
    """
    folder = OutputFolder(spark, output_dir)
    upstream_jobs = {
        PREPARED_EVENTS: partial(ensure_prepared_events, folder, data_dir),
        STORED_MODEL_PROFILES: partial(segment_profiles, spark, data_dir, folder.path),
        ASSOCIATION_RULES: partial(
            mine_association_rules, spark, data_dir, folder.path
        ),
    }
    pending_jobs = (
        job
        for table, job in upstream_jobs.items()
        if not is_derived_from(folder, table, data_dir)
    )
    run_concurrently(spark, *pending_jobs)
    return write_report(spark, folder.path, STORED_MODEL_PROFILES)


def write_report(
    spark: SparkSession, output_dir: str, profiles: str = FITTED_PROFILES
) -> DataFrame:
    """Write ``report.md`` and ``index.md`` from stored tables only; return the headline metrics.

    Raises ``MissingOutputError`` if events, segment ``profiles``, itemsets or rules are missing.
    """
    folder = OutputFolder(spark, output_dir)
    folder.require(PREPARED_EVENTS, profiles, FREQUENT_ITEMSETS, ASSOCIATION_RULES)
    findings = _collect_findings(folder, profiles)
    metrics = _build_headline_metrics(findings)
    with folder.run("write_report") as run:
        run.write_document("report.md", _render_report(findings))
        run.write_document("index.md", _render_index(folder, findings))
        run.report(**metrics)
    return create_small_dataframe(spark, [metrics.values()], _HEADLINE_SCHEMA)


def _load_current_aggregates(folder: OutputFolder) -> dict[str, DataFrame]:
    """Load the behaviour job's stored aggregates, or recompute them if missing or stale."""
    aggregates = build_event_aggregates(folder.read(PREPARED_EVENTS))
    if folder.has_run_since("analyze_behavior", PREPARED_EVENTS):
        return {name: folder.read(name) for name in aggregates}
    return aggregates


def _collect_findings(folder: OutputFolder, profiles: str) -> Findings:
    aggregates = _load_current_aggregates(folder)
    rules_df = folder.read(ASSOCIATION_RULES)
    cube = materialize(aggregates[ACTIVITY_CUBE])
    tables = {
        "scale": aggregates[DATA_SCALE],
        "funnel": behavior.funnel(cube),
        "extremes": behavior.find_activity_extremes(cube),
        "weekend": behavior.weekend_split(cube),
        "categories": behavior.top_categories(cube, REPORT_CATEGORIES),
        "bands": behavior.price_band_conversion(cube),
        "segments": segments.with_segment_names(folder.read(profiles)),
        "itemset_count": folder.read(FREQUENT_ITEMSETS).agg(count("*")),
        "rule_count": rules_df.agg(count("*")),
        "rules": rules.top_rules(rules_df, REPORT_RULES),
    }
    collected = run_concurrently(
        folder.spark, *(table.collect for table in tables.values())
    )
    return dict(zip(tables, collected))


def _lookup_value(rows: Sequence[Row], column: str, **match):
    """Return ``column`` from the first row that satisfies ``match``, or ``None`` if none does."""
    matching = (
        row for row in rows if all(row[name] == value for name, value in match.items())
    )
    return next((row[column] for row in matching), None)


def _build_headline_metrics(findings: Findings) -> dict:
    [totals] = findings["scale"]
    price_extremes = [
        row for row in findings["extremes"] if row.dimension == "price_range"
    ]
    weekend_pct = (
        _lookup_value(findings["weekend"], "share_pct", is_weekend=True) or 0.0
    )
    return {
        "events": totals.events,
        "users": totals.users,
        "sessions": totals.sessions,
        "cart_to_purchase_pct": _lookup_value(
            findings["funnel"], "pct_of_previous", stage="purchase"
        ),
        "weekend_pct": weekend_pct if totals.events else None,
        "best_price_range": _lookup_value(price_extremes, "label", extreme="highest"),
        "worst_price_range": _lookup_value(price_extremes, "label", extreme="lowest"),
        "clusters": len(findings["segments"]),
        "itemsets": findings["itemset_count"][0][0],
        "rules": findings["rule_count"][0][0],
        "top_antecedents": _lookup_value(
            findings["rules"], "antecedents_str", position=1
        ),
        "top_consequents": _lookup_value(
            findings["rules"], "consequents_str", position=1
        ),
        "top_lift": _lookup_value(findings["rules"], "lift", position=1),
    }


def _format_cell(value, fmt: str = TEXT) -> str:
    return (
        "–"
        if value is None
        else " ".join(fmt.format(value).replace("|", r"\|").splitlines())
    )


def render_markdown_table(rows: Sequence, **columns: tuple[str, str]) -> str:
    """Render ``rows`` as a Markdown table; each keyword maps a column to ``(title, format)``."""
    lines = [[title for title, _ in columns.values()], ["---"] * len(columns)]
    lines += [
        [_format_cell(row[name], fmt) for name, (_, fmt) in columns.items()]
        for row in rows
    ]
    return "\n".join(f"| {' | '.join(cells)} |" for cells in lines)


def _label_time_extremes(findings: Findings) -> list[dict]:
    formatters = {
        "hour": "{}:00".format,
        "weekday": lambda weekday: WEEKDAY_NAMES[int(weekday)],
    }
    return [
        {**row.asDict(), "label": formatters[row.dimension](row.label)}
        for row in sorted(findings["extremes"])
        if row.dimension in formatters
    ]


def render_ranking_tables(top_categories: Sequence[Row]) -> list[str]:
    """Render one Markdown table of top categories per ranking: views, purchases and revenue."""
    return [
        render_markdown_table(
            sorted(row for row in top_categories if row.ranking == ranking),
            position=("#", COUNT),
            category_code=("Category", TEXT),
            measure=(ranking.capitalize(), fmt),
        )
        for ranking, fmt in (
            ("views", COUNT),
            ("purchases", COUNT),
            ("revenue", AMOUNT),
        )
    ]


def _render_report(findings: Findings) -> str:
    metrics = _build_headline_metrics(findings)
    day_types = [
        {**row.asDict(), "days": "Weekend" if row.is_weekend else "Working days"}
        for row in findings["weekend"]
    ]
    blocks = [
        "# Shop behaviour report",
        "## Scale",
        render_markdown_table(
            findings["scale"],
            events=("Events", COUNT),
            users=("Users", COUNT),
            sessions=("Sessions", COUNT),
            categories=("Categories", COUNT),
        ),
        "## Funnel",
        render_markdown_table(
            findings["funnel"],
            stage=("Stage", TEXT),
            events=("Events", COUNT),
            pct_of_views=("Of views", RATE),
            pct_of_previous=("Of the stage before", RATE),
        ),
        "## Times (UTC)",
        render_markdown_table(
            _label_time_extremes(findings),
            dimension=("By", TEXT),
            extreme=("Activity", TEXT),
            label=("When", TEXT),
            measure=("Events", COUNT),
        ),
        render_markdown_table(
            day_types,
            days=("Days", TEXT),
            events=("Events", COUNT),
            share_pct=("Share", SHARE),
        ),
        "## Leading categories",
        *render_ranking_tables(findings["categories"]),
        "## Price bands",
        render_markdown_table(
            sorted(findings["bands"], key=lambda row: row.band_no),
            price_range=("Price", TEXT),
            views=("Views", COUNT),
            purchases=("Purchases", COUNT),
            conversion_pct=("Conversion", RATE),
        ),
        _render_price_finding(metrics),
        "## Session segments",
        render_markdown_table(
            sorted(findings["segments"]),
            cluster_id=("Segment", TEXT),
            segment_name=("Kind", TEXT),
            sessions=("Sessions", COUNT),
            share_pct=("Share", SHARE),
            **{name: (f"Mean {name}", AMOUNT) for name in CLUSTERING_FEATURES},
        ),
        "## Association rules",
        _render_rule_finding(metrics),
        render_markdown_table(
            sorted(findings["rules"]),
            position=("#", COUNT),
            antecedents_str=("If", TEXT),
            consequents_str=("Then", TEXT),
            **{name: (name.capitalize(), METRIC) for name in rules.CORE_METRICS},
        ),
    ]
    return "\n\n".join(blocks) + "\n"


def _render_price_finding(metrics: dict) -> str:
    best = _format_cell(metrics["best_price_range"])
    worst = _format_cell(metrics["worst_price_range"])
    return f"The price band that converts best is {best}, and the worst is {worst}."


def _render_rule_finding(metrics: dict) -> str:
    finding = (
        f"{metrics['itemsets']:,} frequent itemsets give {metrics['rules']:,} rules."
    )
    if not metrics["rules"]:
        return finding
    top_rule = f"{_format_cell(metrics['top_antecedents'])} → {_format_cell(metrics['top_consequents'])}"
    return f"{finding} The strongest is {top_rule}, with a lift of {metrics['top_lift']:.2f}."


def _render_index(folder: OutputFolder, findings: Findings) -> str:
    metrics = _build_headline_metrics(findings)
    key_findings = [
        f"{metrics['users']:,} users made {metrics['events']:,} events in "
        f"{metrics['sessions']:,} sessions, which fall into {metrics['clusters']} segments.",
        f"Purchases are {_format_cell(metrics['cart_to_purchase_pct'], RATE)} of carts.",
        f"Weekends see {_format_cell(metrics['weekend_pct'], SHARE)} of all events.",
        _render_price_finding(metrics),
        _render_rule_finding(metrics),
    ]
    outputs = [
        {"table": table, "job": run.job, "folder": folder.location(table, run)}
        for table in sorted({table for run in folder.runs for table in run.tables})
        for run in folder.runs_of(table)
    ]
    blocks = [
        "# Analysis outputs",
        "The details are in [the report](report.md).",
        "## Key findings",
        "\n".join(f"- {finding}" for finding in key_findings),
        *render_ranking_tables(
            [row for row in findings["categories"] if row.position == 1]
        ),
        "## Stored tables",
        render_markdown_table(
            outputs,
            table=("Table", TEXT),
            job=("Written by", TEXT),
            folder=("Folder", TEXT),
        ),
    ]
    return "\n\n".join(blocks) + "\n"
