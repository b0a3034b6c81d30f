"""Select the number of segments with a K-Means parameter sweep."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import kmeans
from shoptrail.operators.points import WeightedPoints
from shoptrail.operators.scaling import Scaler
from shoptrail.operators.segments import SegmentModel
from shoptrail.operators.silhouette import euclidean_silhouettes
from shoptrail.session import create_small_dataframe

logger = logging.getLogger(__name__)

MIN_K, MAX_K = 2, 10


def to_segment_model(
    scaler: Scaler, clustering: kmeans.Clustering | None
) -> SegmentModel:
    """Build a model with zero-based cluster ids, or an empty model if ``clustering`` is None."""
    centres = (
        np.empty((0, len(scaler.features)))
        if clustering is None
        else clustering.centres
    )
    return SegmentModel(scaler, tuple(range(len(centres))), centres)


def fit_model(df: DataFrame, features: Sequence[str], k: int) -> SegmentModel:
    """Standardise the features of a stored table and fit K-Means with ``k`` clusters."""
    scaler = Scaler.fit(df, features)
    return to_segment_model(
        scaler, next(iter(kmeans.fit(WeightedPoints(df, scaler), [k])), None)
    )


@dataclass(frozen=True)
class Sweep:
    """A K-Means fit and its mean Euclidean silhouette score for each K, in ascending order of K."""

    scaler: Scaler
    fits: list[kmeans.Clustering]
    silhouettes: list[float | None]

    @classmethod
    def run(
        cls,
        df: DataFrame,
        features: Sequence[str],
        min_k: int = MIN_K,
        max_k: int = MAX_K,
    ) -> "Sweep":
        """Standardise the features of a stored table, then fit and score every K in the range."""
        if not 1 <= min_k <= max_k:
            raise ValueError(f"there is no number of clusters from {min_k} to {max_k}")
        scaler = Scaler.fit(df, features)
        points = WeightedPoints(df, scaler)
        fits = kmeans.fit(points, range(min_k, max_k + 1))
        sweep = cls(
            scaler, fits, euclidean_silhouettes(points, [fit.centres for fit in fits])
        )
        if sweep.best and len(sweep.best.centres) in (min_k, max_k):
            logger.warning(
                "the best K, %d, is at an end of the range; a better one may lie outside it",
                len(sweep.best.centres),
            )
        return sweep

    @property
    def best(self) -> kmeans.Clustering | None:
        """The fit with the highest silhouette score, with ties broken by the smallest K."""
        scores = [-np.inf if score is None else score for score in self.silhouettes]
        return self.fits[np.argmax(scores)] if self.fits else None

    @property
    def model(self) -> SegmentModel:
        """The segment model for the best fit."""
        return to_segment_model(self.scaler, self.best)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the elbow and silhouette curves as a DataFrame with one row per K."""
        rows = [
            (
                len(fit.centres),
                fit.centres.tolist(),
                fit.inertia,
                silhouette,
                fit is self.best,
            )
            for fit, silhouette in zip(self.fits, self.silhouettes)
        ]
        return create_small_dataframe(
            spark,
            rows,
            "k int, centres array<array<double>>, inertia double, silhouette double, "
            "is_best boolean",
        )
