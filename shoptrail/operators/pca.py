"""Principal component analysis (PCA) of standardised features."""

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, lit

from shoptrail.operators.scaling import Scaler
from shoptrail.session import create_small_dataframe


@dataclass(frozen=True, eq=False)
class Components:
    """Principal axes in standardised space (unit row vectors) and explained variance ratios."""

    scaler: Scaler
    loadings: np.ndarray
    explained_ratios: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, scaler: Scaler, n_components: int = 2) -> "Components":
        """Fit the top ``n_components`` components on the persisted table ``scaler`` was fitted to.

        Spark aggregates the covariance matrix, whose size depends only on the number of features.
        Signs are normalised so each component's largest loading (the first on ties) is positive.
        """
        features = scaler.features
        covariance_aggs = [
            coalesce(avg(col(first) * col(second)), lit(0.0))
            for first, second in combinations_with_replacement(features, 2)
        ]
        covariance = np.zeros((len(features), len(features)))
        covariance[np.triu_indices(len(features))] = (
            scaler.transform(df).agg(*covariance_aggs).first()
        )

        eigenvalues, eigenvectors = np.linalg.eigh(covariance, UPLO="U")
        loadings = eigenvectors.T[::-1][:n_components].copy()
        for loading in loadings:
            magnitudes = np.abs(loading)
            loading *= np.sign(
                loading[np.argmax(magnitudes >= magnitudes.max() - 1e-9)]
            )
        return cls(
            scaler,
            loadings,
            eigenvalues[::-1][:n_components].clip(0) / (eigenvalues.sum() or 1),
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the loadings with one row per component (numbered from 1) and feature."""
        rows = [
            (component, feature, value, float(self.explained_ratios[component - 1]))
            for component, loading in enumerate(self.loadings.tolist(), start=1)
            for feature, value in zip(self.scaler.features, loading)
        ]
        return create_small_dataframe(
            spark,
            rows,
            "component int, feature string, loading double, explained_ratio double",
        )

    def project(self, df: DataFrame) -> DataFrame:
        """Project each row onto the components, adding columns ``pc1``, ``pc2`` and so on."""
        scaled_columns = self.scaler.columns().values()
        return df.withColumns(
            {
                f"pc{component}": sum(
                    value * weight for value, weight in zip(scaled_columns, loading)
                )
                for component, loading in enumerate(self.loadings.tolist(), start=1)
            }
        )
