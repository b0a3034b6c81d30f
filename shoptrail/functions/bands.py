"""Bucketing of numeric values into ordered, labelled bands."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, when

from shoptrail.functions.numbers import INFINITY


@dataclass(frozen=True)
class Bands:
    """Contiguous ranges with inclusive lower bounds and exclusive upper bounds."""

    edges: tuple[float, ...]
    labels: tuple[str, ...]

    def number(self, value: Column) -> Column:
        """Return the 1-based band number for ``value``, or null if it is out of range."""
        band = when(value < self.edges[0], lit(None))
        for band_number, upper_bound in enumerate(self.edges[1:], start=1):
            band = band.when(value < upper_bound, band_number)
        return band

    def name(self, band_number: Column) -> Column:
        """Return the label for a band number."""
        return get(lit(list(self.labels)), band_number - 1)

    def label(self, value: Column) -> Column:
        """Return the band label for ``value``, or null if it is out of range."""
        return self.name(self.number(value))


# The price ranges in dollars, age groups in years and customer spending levels used in reports.
PRICE_BANDS = Bands(
    edges=(0, 50, 100, 200, 500, 1000, 5000, INFINITY),
    labels=("0-50", "50-100", "100-200", "200-500", "500-1000", "1000-5000", "5000+"),
)
AGE_GROUPS = Bands(
    edges=(0, 18, 25, 35, 45, 60, 100),
    labels=("<18", "18-24", "25-34", "35-44", "45-59", "60+"),
)
SPENDING_LEVELS = ("Low", "Medium", "High", "Very High")


def spending_level(total: Column, quartiles: Sequence[float | None]) -> Column:
    """Bucket a customer's total spend by quartile. Boundary values get the lower level."""
    levels = [
        when(total <= lit(edge), name) for edge, name in zip(quartiles, SPENDING_LEVELS)
    ]
    return coalesce(*levels, lit(SPENDING_LEVELS[-1]))
