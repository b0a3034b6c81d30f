"""Join helpers that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from shoptrail.operators.skew import KeySample

BROADCAST_BYTES_SETTING = "spark.shoptrail.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20

_FIXED_WIDTH = (NumericType, BooleanType, DateType, TimestampType)
_BYTES_PER_ROW = 24
_BYTES_PER_FIELD = 8


def measure_size_bytes(df: DataFrame) -> int:
    """Scan ``df`` to estimate its in-memory size in bytes. Returns 0 if it is empty."""
    row_size = lit(_BYTES_PER_ROW + _BYTES_PER_FIELD * len(df.columns)).cast("long")
    for field in df.schema.fields:
        if not isinstance(field.dataType, _FIXED_WIDTH):
            row_size += coalesce(octet_length(col(field.name).cast("string")), lit(0))
    return df.agg(F.sum(row_size)).first()[0] or 0


def get_broadcast_threshold(df: DataFrame) -> int:
    """Return the broadcast threshold in bytes for the Spark session of ``df``."""
    return int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether ``df`` is small enough to broadcast.

    This triggers a scan, so ``df`` should already be stored or materialized.
    """
    return measure_size_bytes(df) <= get_broadcast_threshold(df)


def _check_key_types(left: DataFrame, right: DataFrame, key: Sequence[str]) -> None:
    """Require matching join key types: keys are matched by hash, and hashes depend on the type."""
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    for name in key:
        if left_types[name] != right_types[name]:
            raise TypeError(
                f"join key {name} is both {left_types[name]} and {right_types[name]}"
            )


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: list[str],
    how: str = "inner",
    is_small: bool | None = None,
) -> DataFrame:
    """Join ``facts``, which may have hot keys, to ``lookup``, which has few rows per key.

    Uses a broadcast join if the lookup fits the broadcast threshold, and a salted join otherwise.
    Pass ``is_small`` to reuse an earlier size check. ``how`` must be a join type that preserves or
    filters the rows of ``facts``: inner, left, semi or anti.
    """
    _check_key_types(facts, lookup, on)
    if is_small is None:
        is_small = fits_broadcast(lookup)
    if is_small:
        return facts.join(broadcast(lookup), on, how)
    return _salted_join(facts, lookup, on, how)


def _salted_join(
    facts: DataFrame, lookup: DataFrame, on: list[str], how: str
) -> DataFrame:
    """Run a sort-merge join, salting each hot key of ``facts`` in proportion to its row count.

    The salt is a hash of the whole fact row, so partitioning is deterministic across task retries.
    Only the lookup rows for hot keys are replicated.
    """
    sample = KeySample.take(facts, *on)
    salt_count = col("_salts")
    if not sample.hot:
        return facts.join(lookup.hint("merge"), on, how)

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return sample.with_salt_count(df).select(*df.columns, salt.alias("_salt"))

    salted_facts = with_salt(facts, pmod(F.hash(*facts.columns), salt_count))
    replicated_lookup = with_salt(lookup, explode(sequence(lit(0), salt_count - 1)))
    return salted_facts.join(replicated_lookup.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def prefilter_by_keys(
    history: DataFrame, news: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return a superset of the ``history`` rows whose ``key`` occurs in the materialized ``news``.

    If the 8-byte hashes of the new keys can be broadcast, a semi join drops nearly all other rows at
    scan time, so a later exact join avoids shuffling the full history. Otherwise all rows are kept.
    """
    _check_key_types(history, news, key)
    key_hashes = news.select(xxhash64(*key).alias("_hash"))
    if not fits_broadcast(key_hashes):
        return history
    return history.join(broadcast(key_hashes), xxhash64(*key) == col("_hash"), "semi")


def combine_single_row_frames(*dfs: DataFrame) -> DataFrame:
    """Combine DataFrames of at most one row each into a single row, with nulls for empty inputs."""
    combined = dfs[0]
    for df in dfs[1:]:
        combined = combined.unionByName(df, allowMissingColumns=True)
    return combined.agg(*(F.max(name).alias(name) for name in combined.columns))
