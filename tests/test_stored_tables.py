"""Tests for the auxiliary tables that jobs write, checked against hand-computed rows."""

from datetime import date
from pathlib import Path

import pytest

from shoptrail.operators.rules import METRICS
from shoptrail.operators.sessions import CLUSTERING_FEATURES
from shoptrail.plans import baskets, mining, publishing, segmentation, segments
from shoptrail.sources.outputs import OutputFolder
from tests.builders import make_event, stored_rows, write_table
from tests.comparison import assert_same_rows, collect_rows

MONDAY = date(2025, 3, 10)
SATURDAY = date(2025, 3, 15)
SPECIAL_CHARS_TEXT = 'tea, "green"\n茶 '


@pytest.fixture(scope="module")
def small_dir(tmp_path_factory):
    """Create input data with a Monday session that buys a lamp and two view-only Saturday sessions."""
    data_dir = tmp_path_factory.mktemp("small")
    morning = "09:00:00"
    evening = "20:00:00"
    tea_product = {"category_code": SPECIAL_CHARS_TEXT, "product_id": 2, "price": 60.0}
    rows = [
        make_event("buyer", event_type, f"{MONDAY} {morning}")
        for event_type in ("view", "cart", "purchase")
    ]
    rows += [make_event("buyer", at=f"{MONDAY} {morning}", **tea_product)]
    rows += [
        make_event(session, at=f"{SATURDAY} {evening}")
        for session in ("first", "second")
    ]
    model_rows = [
        {
            "cluster_id": n,
            "feature": name,
            "feature_mean": 0,
            "feature_scale": 1,
            "centre": n,
        }
        for n in (0, 3)
        for name in CLUSTERING_FEATURES
    ]
    write_table(data_dir, "segment_model", model_rows)
    return write_table(data_dir, "shop_events", rows)


@pytest.fixture(scope="module")
def published(spark, small_dir, tmp_path_factory):
    """Run the full pipeline, publish the results and return the output folder."""
    output_dir = str(tmp_path_factory.mktemp("published"))
    publishing.publish_results(spark, small_dir, output_dir)
    return OutputFolder(spark, output_dir)


def _run_job(job, spark, data_dir: str, output_dir: Path) -> OutputFolder:
    job(spark, data_dir, str(output_dir))
    return OutputFolder(spark, str(output_dir))


def _read_exported_rows(
    folder: OutputFolder, job_name: str, export_name: str
) -> list[dict]:
    return stored_rows(folder.location(export_name, folder.last_run(job_name)))


@pytest.mark.parametrize(
    ("table", "columns", "expected"),
    [
        (
            "funnel",
            "stage events pct_of_views",
            [("view", 4, 100.0), ("cart", 1, 25.0), ("purchase", 1, 25.0)],
        ),
        (
            "hourly_activity",
            "hour events views purchases",
            [(9, 4, 2, 1), (20, 2, 2, 0)],
        ),
        ("weekday_activity", "weekday events", [(0, 4), (5, 2)]),
        (
            "weekend_split",
            "is_weekend events share_pct",
            [(False, 4, 200 / 3), (True, 2, 100 / 3)],
        ),
        (
            "top_categories",
            "ranking position category_code measure",
            [
                ("views", 1, "home.lamp", 3.0),
                ("views", 2, SPECIAL_CHARS_TEXT, 1.0),
                ("purchases", 1, "home.lamp", 1.0),
                ("revenue", 1, "home.lamp", 10.0),
            ],
        ),
        (
            "top_category_conversion",
            "category_code conversion_pct view_rank",
            [("home.lamp", 100 / 3, 1), (SPECIAL_CHARS_TEXT, 0.0, 2)],
        ),
        (
            "price_band_conversion",
            "views purchases conversion_pct",
            [(3, 1, 100 / 3), (1, 0, 0.0), *[(0, 0, None)] * 5],
        ),
        (
            "session_segment_funnel",
            "cluster_id events purchases revenue conversion_pct",
            [(0, 2, 0, 0.0, 0.0), (1, 4, 1, 10.0, 25.0)],
        ),
        (
            "session_segment_places",
            "user_session k cluster_id pc1",
            [
                ("first", 2, 0, -(3**0.5)),
                ("second", 2, 0, -(3**0.5)),
                ("buyer", 2, 1, 12**0.5),
            ],
        ),
    ],
)
def test_analysis_tables_match_expected_rows(published, table, columns, expected):
    assert_same_rows(published.read(table).select(columns.split()), expected)


def test_published_files_preserve_order_and_special_characters(published):
    itemsets = _read_exported_rows(
        published, "publish_results", "published_frequent_itemsets"
    )
    assert [row["itemset"] for row in itemsets] == [
        "home.lamp",
        f"home.lamp, {SPECIAL_CHARS_TEXT}",
        SPECIAL_CHARS_TEXT,
    ]
    rules = _read_exported_rows(
        published, "publish_results", "published_association_rules"
    )
    assert [row["consequents_str"] for row in rules] == [
        SPECIAL_CHARS_TEXT,
        "home.lamp",
    ]
    assert list(rules[0])[3:] == list(METRICS)
    assert (
        len(
            _read_exported_rows(
                published, "mine_association_rules", "frequent_itemsets_csv"
            )
        )
        == 3
    )
    for job_name, export_name in [
        ("publish_results", "published_cluster_profiles"),
        ("segment_sessions", "session_segment_profiles_csv"),
    ]:
        sizes = [
            (row["sessions"], row["event_count"])
            for row in _read_exported_rows(published, job_name, export_name)
        ]
        assert sizes == [("2", "1.0"), ("1", "4.0")]
    documents_dir = published.location(
        "documents", published.last_run("publish_results")
    )
    index_text = Path(documents_dir, "index.md").read_text("utf-8")
    assert all(
        f"| 1 | home.lamp | {measure} |" in index_text
        for measure in ("3", "1", "10.00")
    )
    assert index_text.count("/published_") == 3


def test_republishing_and_projecting_skip_fitting_and_mining(
    spark, small_dir, published
):
    publishing.publish_results(spark, small_dir, published.path)
    projected_df = segmentation.project_fitted_segments(
        spark, small_dir, published.path
    )
    assert_same_rows(projected_df.select("pc1_ratio", "pc2_ratio"), [(1.0, 0.0)] * 3)
    new_runs = OutputFolder(spark, published.path).runs[len(published.runs) :]
    assert [run.job for run in new_runs] == ["publish_results"]


def test_standardize_sessions_writes_scaler_parameters(spark, small_dir, tmp_path):
    folder = _run_job(segmentation.standardize_sessions, spark, small_dir, tmp_path)
    scaler = {
        feature: params
        for feature, *params in collect_rows(folder.read("session_scaler"))
    }
    assert scaler["event_count"] == pytest.approx([2, 2**0.5])
    assert scaler["session_duration_min"] == [0, 1] and len(scaler) == 7


def test_segment_profiles_are_exported_for_stored_model(spark, small_dir, tmp_path):
    folder = _run_job(segments.segment_profiles, spark, small_dir, tmp_path)
    rows = _read_exported_rows(folder, "segment_profiles", "segment_profiles_csv")
    values = [
        (row["cluster_id"], row["sessions"], row["purchase_amount"]) for row in rows
    ]
    assert values == [("0", "2", "0.0"), ("3", "1", "10.0")]


def test_basket_matrix_is_written_with_column_mapping(spark, small_dir, tmp_path):
    folder = _run_job(baskets.basket_matrix, spark, small_dir, tmp_path)
    assert_same_rows(
        folder.read("basket_matrix_columns"),
        [("home.lamp", 0, 1), (SPECIAL_CHARS_TEXT, 1, 1)],
    )
    assert_same_rows(folder.read("basket_matrix"), [("buyer", 2, (0, 1))])


def test_unserializable_baskets_are_quarantined(spark, tmp_path):
    interactions = [("good", "a"), ("good", "b"), ("odd", "a"), ("odd", "back\\slash")]
    rows = [make_event(session, category_code=code) for session, code in interactions]
    data_dir = write_table(tmp_path, "shop_events", rows)
    folder = _run_job(baskets.export_baskets_csv, spark, data_dir, tmp_path / "out")
    assert_same_rows(
        folder.read("quarantined_baskets"), [("odd", ("a", "back\\slash"))]
    )


def test_unparseable_saved_baskets_are_quarantined(spark, tmp_path):
    text_by_session = {"good": "['b', 'a']", "cut": "['a', 'b", "none": None}
    rows = [
        {"user_session": session, "items_text": text}
        for session, text in text_by_session.items()
    ]
    data_dir = write_table(tmp_path, "saved_baskets", rows)
    folder = _run_job(mining.remine_saved_baskets, spark, data_dir, tmp_path / "out")
    assert_same_rows(folder.read("quarantined_saved_baskets"), rows[1:])
    assert_same_rows(folder.read("parsed_saved_baskets"), [("good", ("a", "b"))])


def test_order_category_rules_writes_itemsets(spark, tmp_path):
    order_items = [(1, "a"), (1, "b"), (1, "b"), (2, "a"), (2, "c"), (3, "a")]
    lines = [
        {"row_no": n, "order_id": o, "product_category": c}
        for n, (o, c) in enumerate(order_items)
    ]
    data_dir = write_table(tmp_path, "shop_orders", lines)
    folder = _run_job(mining.order_category_rules, spark, data_dir, tmp_path / "out")
    expected = [
        (("a",), 1.0),
        *((tuple(codes), 0.5) for codes in ("b", "c", "ab", "ac")),
    ]
    assert_same_rows(
        folder.read("order_itemsets").select("itemset", "support"), expected
    )


def test_recommendations_are_evaluated_against_popularity_baseline(spark, tmp_path):
    train_baskets = ["['a', 'b']", "['c', 'd']", "['c', 'd']"]
    train_rows = [
        {"user_session": str(n), "items_text": text}
        for n, text in enumerate(train_baskets)
    ]
    interactions = [(session, code) for session in ("ab", "az") for code in session]
    write_table(
        tmp_path,
        "shop_events",
        [make_event(s, category_code=code) for s, code in interactions],
    )
    data_dir = write_table(tmp_path, "saved_baskets", train_rows)
    folder = _run_job(
        mining.evaluate_recommendations, spark, data_dir, tmp_path / "out"
    )
    assert_same_rows(
        folder.read("recommendation_scores"),
        [
            ("rules", "a", 2, 1, 1, 1, 0.5),
            ("rules", "b", 1, 1, 1, 1, 1.0),
            ("rules", "z", 1, 1, 0, 0, 0.0),
            ("popular", "a", 2, 2, 0, 2, 1 / 3),
            ("popular", "b", 1, 1, 0, 1, 1 / 3),
            ("popular", "z", 1, 1, 0, 0, 0.0),
        ],
    )
