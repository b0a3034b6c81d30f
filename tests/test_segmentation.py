"""Test fitted models, silhouette scores and PCA against brute-force NumPy implementations."""

import logging

import numpy as np
import pytest

from shoptrail.operators import kmeans, points, segments
from shoptrail.operators.orders import CUSTOMER_FEATURES
from shoptrail.operators.scaling import Scaler
from shoptrail.operators.segments import InvalidModelError, SegmentModel
from shoptrail.operators.sessions import CLUSTERING_FEATURES
from shoptrail.plans import orders_sql, preparation_sql, segmentation
from shoptrail.plans import segments as segment_jobs
from shoptrail.plans.common import FITTED_PROFILES, load_segment_model
from shoptrail.session import create_small_dataframe
from shoptrail.sources.outputs import OutputFolder
from tests import odd_tables
from tests.builders import make_event, override_spark_conf, write_table
from tests.comparison import assert_same_rows, collect_rows, run_sql


def _load_feature_matrix(data_dir: str, sql: str, features) -> tuple[list, np.ndarray]:
    table = run_sql(data_dir, f"FROM ({sql}) ORDER BY 1")
    values = table.select(list(features)).to_pandas().to_numpy(float)
    return table.column(0).to_pylist(), np.nan_to_num(values, posinf=0, neginf=0)


def _load_session_features(data_dir: str) -> tuple[list, np.ndarray]:
    return _load_feature_matrix(
        data_dir, preparation_sql.SESSION_FEATURES, CLUSTERING_FEATURES
    )


def _standardise(values: np.ndarray) -> np.ndarray:
    return (values - values.mean(0)) / np.where(values.std(0) > 0, values.std(0), 1)


def _scale_session_features(model: SegmentModel, data_dir: str) -> np.ndarray:
    return (
        _load_session_features(data_dir)[1] - model.scaler.means
    ) / model.scaler.scales


def _compute_squared_distances(values: np.ndarray, centres) -> np.ndarray:
    return ((values[:, None, :] - np.asarray(centres)[None]) ** 2).sum(2)


def _lloyd_step(
    values: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    labels = _compute_squared_distances(values, centres).argmin(1)
    means = [
        values[labels == i].mean(0) if i in labels else centre
        for i, centre in enumerate(centres)
    ]
    return np.array(means), labels


def _compute_best_inertia(rows: np.ndarray, k: int) -> float:
    values, weights = np.unique(rows, axis=0, return_counts=True)
    rng = np.random.default_rng(k)
    best_inertia = np.inf
    for _ in range(10):
        centres = rows[[rng.integers(len(rows))]]
        prev_centres = np.inf
        sq_distances = _compute_squared_distances(values, centres)[:, 0]
        while len(centres) < k:
            candidates = values[
                rng.choice(
                    len(values), 4, p=sq_distances * weights / (sq_distances @ weights)
                )
            ]
            candidate_sq_distances = np.minimum(
                sq_distances[:, None], _compute_squared_distances(values, candidates)
            )
            best_index = (weights @ candidate_sq_distances).argmin()
            centres = np.vstack([centres, candidates[best_index]])
            sq_distances = candidate_sq_distances[:, best_index]
        while not np.allclose(centres, prev_centres, atol=1e-3):
            labels = ((centres**2).sum(1) - 2 * values @ centres.T).argmin(1)
            sizes, *sums = (
                np.bincount(labels, weights * column, k) for column in (1, *values.T)
            )
            prev_centres = centres
            centres = np.where(sizes, sums / np.maximum(sizes, 1), centres.T).T
        best_inertia = min(
            best_inertia, _compute_squared_distances(values, centres).min(1) @ weights
        )
    return best_inertia


def _compute_silhouette_scores(
    values: np.ndarray, labellings: list[np.ndarray], power: float = 1
) -> list[float]:
    """Return the mean silhouette score of each labelling, using all pairs of distinct rows."""
    distinct, first_indices, weights = np.unique(
        values, axis=0, return_index=True, return_counts=True
    )
    assignments = [
        np.unique(labels[first_indices], return_inverse=True)[1]
        for labels in labellings
    ]
    memberships = [
        np.eye(assignment.max() + 1)[assignment] * weights[:, None]
        for assignment in assignments
    ]
    totals = np.zeros(len(assignments))
    sq_norms = (distinct**2).sum(1)
    for start in range(0, len(distinct), 500):
        block = slice(start, start + 500)
        sq_distances = np.abs(
            sq_norms[block, None] + sq_norms - 2 * distinct[block] @ distinct.T
        )
        distances = sq_distances ** (power / 2)
        for i, (assignment, membership) in enumerate(zip(assignments, memberships)):
            sums = distances @ membership
            sizes = membership.sum(0)
            is_own_cluster = membership[block] > 0
            within = sums[is_own_cluster] / np.maximum(sizes[assignment[block]] - 1, 1)
            between = np.where(is_own_cluster, np.inf, sums / sizes).min(1)
            scores = (
                (between - within)
                / np.maximum(within, between)
                * (sizes[assignment[block]] > 1)
            )
            totals[i] += scores @ weights[block]
    return list(totals / len(values))


def _assert_good_segments(
    result_df, keys: list, raw_features: np.ndarray
) -> np.ndarray:
    rows_by_key = {key: rest for key, *rest in collect_rows(result_df)}
    values = _standardise(raw_features)
    assert sorted(rows_by_key) == sorted(keys)
    [k], labels = {k for k, _ in rows_by_key.values()}, np.array(
        [rows_by_key[key][1] for key in keys]
    )
    assert set(labels) == set(range(k))
    assert len(np.unique(np.column_stack([raw_features, labels]), axis=0)) == len(
        np.unique(raw_features, axis=0)
    )
    sq_distances = _compute_squared_distances(
        values, [values[labels == cluster].mean(0) for cluster in range(k)]
    )
    assert (sq_distances.argmin(1) == labels).mean() >= 0.99
    assert sq_distances[
        np.arange(len(labels)), labels
    ].sum() <= 1.1 * _compute_best_inertia(values, k)
    return labels


def test_k_sweep_has_low_inertia_and_exact_silhouettes(spark, filled_dir):
    values = _standardise(_load_session_features(filled_dir)[1])
    sweep = segmentation.k_sweep(spark, filled_dir).orderBy("k").collect()
    assert (
        [row.k for row in sweep]
        == [len(row.centres) for row in sweep]
        == list(range(2, 11))
    )
    for row in sweep:
        assert row.inertia == pytest.approx(
            _compute_squared_distances(values, row.centres).min(1).sum()
        )
        assert row.inertia <= 1.1 * _compute_best_inertia(values, row.k)
    exact = _compute_silhouette_scores(
        values,
        [_compute_squared_distances(values, row.centres).argmin(1) for row in sweep],
    )
    assert [row.silhouette for row in sweep] == pytest.approx(exact, abs=1e-6)
    assert [row.k for row in sweep if row.is_best] == [2 + np.argmax(exact)]


def test_k_sweep_stays_accurate_on_many_distinct_sessions(
    spark, large_shop_dir, caplog
):
    values = _standardise(_load_session_features(large_shop_dir)[1])
    assert len(np.unique(values, axis=0)) > 20_000
    with caplog.at_level(logging.WARNING):
        sweep = segmentation.k_sweep(spark, large_shop_dir).orderBy("k").collect()
    exact = _compute_silhouette_scores(
        values,
        [_compute_squared_distances(values, row.centres).argmin(1) for row in sweep],
    )
    assert [row.silhouette for row in sweep] == pytest.approx(exact, abs=0.01)
    assert all(
        row.inertia <= 1.1 * _compute_best_inertia(values, row.k) for row in sweep
    )
    assert ("end of the range" in caplog.text) == (
        sweep[0].is_best or sweep[-1].is_best
    )


def test_session_segments_are_stored_with_their_model(spark, filled_dir, tmp_path):
    keys, raw_features = _load_session_features(filled_dir)
    result_df = segmentation.segment_sessions(spark, filled_dir, str(tmp_path))
    labels = _assert_good_segments(result_df, keys, raw_features)

    folder = OutputFolder(spark, str(tmp_path))
    [best_fit] = folder.read("session_k_sweep").filter("is_best").collect()
    assert best_fit.k == max(labels) + 1
    model = SegmentModel.from_frame(
        folder.read("session_segment_model"), CLUSTERING_FEATURES
    )
    assert (
        _compute_squared_distances(
            _scale_session_features(model, filled_dir), model.centres
        ).argmin(1)
        == labels
    ).all()
    for cluster, size, _, *means in collect_rows(folder.read(FITTED_PROFILES)):
        assert size == (labels == cluster).sum()
        assert means == pytest.approx(raw_features[labels == cluster].mean(0))


def test_fitted_segments_are_projected_onto_principal_components(
    spark, odd_dir, tmp_path
):
    projected_df = segmentation.project_fitted_segments(spark, odd_dir, str(tmp_path))
    labels_df = OutputFolder(spark, str(tmp_path)).read("session_segments")
    expected_df = labels_df.join(
        segmentation.pca_projection(spark, odd_dir), "user_session"
    )
    variance_ratios = dict(
        collect_rows(
            segmentation.pca_components(spark, odd_dir).drop("feature", "loading")
        )
    )
    assert_same_rows(
        projected_df,
        [
            (*row, variance_ratios[1], variance_ratios[2])
            for row in collect_rows(expected_df)
        ],
    )


def test_customer_segments_are_stored_with_their_model(spark, filled_dir, tmp_path):
    keys, raw_features = _load_feature_matrix(
        filled_dir, orders_sql.CUSTOMER_FEATURES, CUSTOMER_FEATURES
    )
    result_df = segmentation.segment_customers(spark, filled_dir, str(tmp_path))
    labels = _assert_good_segments(result_df, keys, raw_features)
    model_df = OutputFolder(spark, str(tmp_path)).read("customer_segment_model")
    model = SegmentModel.from_frame(model_df, CUSTOMER_FEATURES)
    scaled_features = (raw_features - model.scaler.means) / model.scaler.scales
    assert (
        _compute_squared_distances(scaled_features, model.centres).argmin(1) == labels
    ).all()


def test_all_initializations_converge_on_full_customer_dataset(
    spark, tmp_path, monkeypatch
):
    rng = np.random.default_rng(0)
    amounts, durations = rng.normal(size=(2, 10_000)) + 20 * rng.integers(
        2, size=(2, 10_000)
    )
    order_lines = [
        {
            "row_no": n,
            "customer_id": n,
            "total_amount": amount,
            "session_duration_minutes": duration,
        }
        for n, (amount, duration) in enumerate(zip(amounts, durations))
    ]
    data_dir = write_table(tmp_path, "shop_orders", order_lines)
    evaluate = kmeans.evaluate
    evaluations = []
    monkeypatch.setattr(
        kmeans,
        "evaluate",
        lambda *args: evaluations.append(evaluate(*args)) or evaluations[-1],
    )
    result_df = segmentation.segment_customers(spark, data_dir, min_k=3, max_k=4)
    keys, raw_features = _load_feature_matrix(
        data_dir, orders_sql.CUSTOMER_FEATURES, CUSTOMER_FEATURES
    )
    _assert_good_segments(result_df, keys, raw_features)
    fits = [fit for evaluation in evaluations for fit in evaluation]
    assert {fit.sizes.sum() for fit in fits} == {10_000}
    assert sum(fit.has_settled for fit in fits) == 2 * kmeans.NUM_INITIALIZATIONS


def test_initialization_selects_single_outlier_among_many_points(spark):
    df = spark.range(50_000, numPartitions=3).selectExpr(
        "if(id = 7, 1e6d, id / 5e4d) AS x"
    )
    weighted_points = points.WeightedPoints(df, Scaler(("x",), (0.0,), (1.0,)))
    assert all(
        centres.max() == 1e6
        for centres in kmeans._starting_centres(weighted_points, [2], 10)
    )


def test_reloaded_model_has_ten_converged_clusters(spark, filled_dir):
    values = _standardise(_load_session_features(filled_dir)[1])
    clusters = sorted(segmentation.kmeans_session_model(spark, filled_dir).collect())
    assert [row.cluster_id for row in clusters] == list(range(10))
    sq_distances = _compute_squared_distances(values, [row.centre for row in clusters])
    for row in clusters:
        is_member = sq_distances.argmin(1) == row.cluster_id
        assert row.sessions == is_member.sum() > 0
        assert row.inertia == pytest.approx(
            sq_distances.min(1)[is_member].sum(), abs=1e-9
        )
        assert np.linalg.norm(values[is_member].mean(0) - row.centre) <= 0.05
    assert sum(row.inertia for row in clusters) <= 1.1 * _compute_best_inertia(
        values, 10
    )


def test_fit_does_not_depend_on_partitioning(spark, odd_dir):
    expected = collect_rows(
        segmentation.kmeans_session_model(spark, odd_dir).orderBy("cluster_id")
    )
    many_partitions_conf = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.enabled": "false",
    }
    with override_spark_conf(spark, many_partitions_conf):
        actual = collect_rows(
            segmentation.kmeans_session_model(spark, odd_dir).orderBy("cluster_id")
        )
    assert np.allclose([row[1] for row in actual], [row[1] for row in expected])


@pytest.mark.parametrize("kinds", [1, 3])
def test_cluster_count_is_capped_by_distinct_feature_vectors(spark, tmp_path, kinds):
    rows = [
        make_event(f"s{n}", product_id=item)
        for n in range(12)
        for item in range(n % kinds + 1)
    ]
    data_dir = write_table(tmp_path, "shop_events", rows)
    sizes_df = segmentation.kmeans_session_model(spark, data_dir).select("sessions")
    assert collect_rows(sizes_df) == [(12 // kinds,)] * kinds
    labels_df = (
        segmentation.segment_sessions(spark, data_dir)
        .select("k", "cluster_id")
        .distinct()
    )
    assert_same_rows(labels_df, [(kinds, cluster) for cluster in range(kinds)])


def test_empty_cluster_is_reinitialized(spark, monkeypatch):
    df = create_small_dataframe(spark, [(0.0,), (1.0,), (10.0,), (11.0,)], "x double")
    monkeypatch.setattr(
        kmeans, "_starting_centres", lambda *_: [np.array([[5.0], [1e6]])]
    )
    [clustering] = kmeans.fit(
        points.WeightedPoints(df, Scaler(("x",), (0.0,), (1.0,))), [2]
    )
    assert sorted(clustering.centres.ravel()) == [0.5, 10.5]


def test_centre_extrapolation_reduces_iterations_without_increasing_inertia(
    spark, monkeypatch
):
    df = spark.range(1000, numPartitions=1).selectExpr("id / 100d AS x")
    weighted_points = points.WeightedPoints(df, Scaler(("x",), (0.0,), (1.0,)))
    evaluate = kmeans.evaluate
    monkeypatch.setattr(
        kmeans, "_starting_centres", lambda *_: [np.arange(4.0)[:, None] / 10]
    )

    def fit_and_record_inertias() -> list[float]:
        evaluations = []
        monkeypatch.setattr(
            kmeans,
            "evaluate",
            lambda *args: evaluations.append(evaluate(*args)) or evaluations[-1],
        )
        kmeans.fit(weighted_points, [4])
        return [fit.inertia for (fit,) in evaluations]

    accelerated = fit_and_record_inertias()
    monkeypatch.setattr(kmeans, "_DRIFT_STRIDE", 1)
    baseline = fit_and_record_inertias()
    assert (
        accelerated == sorted(accelerated, reverse=True)
        and accelerated[-1] <= 1.001 * baseline[-1]
    )
    assert len(accelerated) <= 0.75 * len(baseline)


def test_missing_and_infinite_features_are_treated_as_zero(spark):
    values = [None, float("nan"), float("inf"), -float("inf"), 5.0]
    df = create_small_dataframe(
        spark, [(value, 0.1) for value in values], "x double, constant double"
    )
    scaler = Scaler.fit(df.repartition(3), ["x", "constant"])
    assert_same_rows(scaler.transform(df), [(-0.5, 0.0)] * 4 + [(2.0, 0.0)])


@pytest.mark.parametrize(
    "job",
    [
        segmentation.k_sweep,
        segmentation.kmeans_session_model,
        segmentation.segment_customers,
        segmentation.segment_sessions,
        segmentation.project_fitted_segments,
        segmentation.pca_projection,
        segmentation.segment_map,
        segment_jobs.name_segments,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()


def test_refined_centres_match_twenty_lloyd_iterations(spark, any_dir, tmp_path):
    model = load_segment_model(spark, any_dir)
    values, centres = _scale_session_features(model, any_dir), model.centres
    for _ in range(20):
        centres, labels = _lloyd_step(values, centres)
    assert_same_rows(
        segmentation.refine_segment_centres(spark, any_dir, str(tmp_path)),
        [
            (cluster, feature, coordinate, int((labels == i).sum()))
            for i, cluster in enumerate(model.cluster_ids)
            for feature, coordinate in zip(CLUSTERING_FEATURES, centres[i].tolist())
        ],
    )
    model_df = OutputFolder(spark, str(tmp_path)).read("refined_segment_model")
    assert SegmentModel.from_frame(model_df, CLUSTERING_FEATURES).scaler == model.scaler


def test_stored_model_silhouettes_match_brute_force(spark, filled_dir):
    model = load_segment_model(spark, filled_dir)
    values = _scale_session_features(model, filled_dir)
    labels = _compute_squared_distances(values, model.centres).argmin(1)
    [euclidean], [squared] = (
        _compute_silhouette_scores(values, [labels], power) for power in (1, 2)
    )
    assert collect_rows(segment_jobs.silhouette_euclidean(spark, filled_dir)) == [
        (len(values), len(set(labels)), pytest.approx(euclidean, abs=1e-6))
    ]
    overall = segment_jobs.silhouette_squared(spark, filled_dir).first().overall
    assert overall == pytest.approx(squared)


def test_sampled_silhouette_is_within_tolerance(spark, large_shop_dir):
    model = load_segment_model(spark, large_shop_dir)
    values = _scale_session_features(model, large_shop_dir)
    [exact] = _compute_silhouette_scores(
        values, [_compute_squared_distances(values, model.centres).argmin(1)]
    )
    estimate = (
        segment_jobs.silhouette_euclidean(spark, large_shop_dir).first().silhouette
    )
    assert 1e-7 < abs(estimate - exact) <= 0.02


@pytest.mark.parametrize("sessions", [0, 2])
def test_silhouette_is_null_for_fewer_than_two_clusters(spark, tmp_path, sessions):
    write_table(tmp_path, "segment_model", odd_tables.segment_model())
    data_dir = write_table(
        tmp_path, "shop_events", [make_event(f"s{n}") for n in range(sessions)]
    )
    num_clusters = min(sessions, 1)
    euclidean_df = segment_jobs.silhouette_euclidean(spark, data_dir)
    squared_df = segment_jobs.silhouette_squared(spark, data_dir)
    assert collect_rows(euclidean_df) == [(sessions, num_clusters, None)]
    assert collect_rows(squared_df) == [(2, 2, None, None)] * num_clusters


def test_pca_components_and_projection_match_numpy_svd(spark, filled_dir):
    keys, raw_features = _load_session_features(filled_dir)
    values = _standardise(raw_features)
    _, singular_values, components = np.linalg.svd(values, full_matrices=False)
    loadings = np.array(
        [vector * np.sign(vector[np.abs(vector).argmax()]) for vector in components[:2]]
    )
    variance_ratios = (singular_values**2 / (singular_values**2).sum()).tolist()
    assert_same_rows(
        segmentation.pca_components(spark, filled_dir),
        [
            (i + 1, feature, loading, variance_ratios[i])
            for i in range(2)
            for feature, loading in zip(CLUSTERING_FEATURES, loadings[i].tolist())
        ],
    )
    projections = values @ loadings.T
    expected = [
        (key, *projection) for key, projection in zip(keys, projections.tolist())
    ]
    assert_same_rows(segmentation.pca_projection(spark, filled_dir), expected)

    model = load_segment_model(spark, filled_dir)
    nearest = _compute_squared_distances(
        _scale_session_features(model, filled_dir), model.centres
    ).argmin(1)
    labels = np.array(model.cluster_ids)[nearest]
    binned_points = np.column_stack([labels, (projections // 0.25 + 0.5) * 0.25])
    cells, counts = (
        array.tolist() for array in np.unique(binned_points, axis=0, return_counts=True)
    )
    assert_same_rows(
        segmentation.segment_map(spark, filled_dir),
        [(int(cluster), x, y, count) for (cluster, x, y), count in zip(cells, counts)],
    )


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (
            lambda rows: [{**rows[0], "feature": "shoe_size"}, *rows[1:]],
            "unknown features: shoe_size",
        ),
        (lambda rows: rows[1:], "every feature exactly once"),
        (
            lambda rows: [{**row, "feature_scale": 0.0} for row in rows],
            "must be positive",
        ),
    ],
)
def test_scoring_rejects_invalid_model(spark, tmp_path, damage, complaint):
    data_dir = write_table(
        tmp_path, "segment_model", damage(odd_tables.segment_model())
    )
    with pytest.raises(InvalidModelError, match=complaint):
        segment_jobs.score_new_sessions(spark, data_dir)


def test_segments_are_named_by_purchase_and_browsing_activity(spark):
    profiles = {
        "low-activity": [(0, 600, 1.2, 0.0, 0.0)],
        "browsing": [(1, 250, 5.0, 0.0, 0.0), (2, 5, 50.0, 0.1, 20.0)],
        "buying": [(3, 100, 4.0, 1.1, 150.0)],
        "high-value": [(4, 15, 9.0, 2.5, 1100.0)],
    }
    df = create_small_dataframe(
        spark,
        [row for rows in profiles.values() for row in rows],
        "cluster_id long, sessions long, event_count double, purchase_count double, "
        "purchase_amount double",
    )
    assert_same_rows(
        segments.with_segment_names(df).select("cluster_id", "segment_name"),
        [(row[0], name) for name, rows in profiles.items() for row in rows],
    )


def test_stored_model_has_all_four_segment_types(spark, shop_dir):
    named_segments = segment_jobs.name_segments(spark, shop_dir).collect()
    assert len({row.segment_name for row in named_segments}) == 4
    assert (
        max(named_segments, key=lambda row: row.purchase_amount).segment_name
        == "high-value"
    )
    assert (
        min(named_segments, key=lambda row: row.event_count).segment_name
        == "low-activity"
    )
