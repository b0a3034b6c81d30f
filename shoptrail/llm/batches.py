"""Helpers for applying vectorized functions to DataFrame columns in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.llm.arrays import bounded_slices

# Intermediate arrays use tens of times as much memory as the input text.
SLICE_BYTES = 2 * 2**20

# Takes one Arrow array per input column and returns one array or list per output column.
ArrayFunction = Callable[..., Sequence]


def sanitize_text(column: Column | str) -> Column:
    """Cast to a string Python can decode: invalid UTF-8 becomes U+FFFD and null becomes empty."""
    column = col(column) if isinstance(column, str) else column
    return coalesce(make_valid_utf8(column.cast("string")), lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_struct_fields(
    df: DataFrame, struct: Column, names: Sequence[str]
) -> DataFrame:
    """Add the named fields of ``struct`` as columns, replacing any columns with the same names."""
    temp_col = unique_column_name(df, "_fields")
    fields = {name: col(temp_col)[name] for name in names}
    return df.withColumn(temp_col, struct).withColumns(fields).drop(temp_col)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def rows_to_columns(rows: Iterable[tuple], n_columns: int) -> list:
    """Transpose rows into columns, returning ``n_columns`` empty columns if there are no rows."""
    return list(zip(*rows)) or [()] * n_columns


def to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from lists, NumPy arrays or Arrow arrays, casting them to ``schema``."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def release_memory() -> None:
    """Release unused Arrow memory to the OS, since Spark reuses Python workers across tasks."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _iter_slices(
    columns: Sequence[pa.Array], slice_bytes: int
) -> Iterator[list[pa.Array]]:
    """Yield row slices bounded by the size of the first column, which contains strings or lists."""
    is_list = pa.types.is_list(columns[0].type)
    sizes = (
        pc.list_value_length(columns[0]) if is_list else pc.binary_length(columns[0])
    )
    for row_slice in bounded_slices(sizes.fill_null(0).to_numpy(), slice_bytes):
        yield [column[row_slice] for column in columns]
    release_memory()


def with_arrow_columns(
    df: DataFrame,
    input_cols: Sequence[Column | str],
    func: ArrayFunction,
    output_schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``output_schema``, for which ``func`` must return one value per row.

    Only ``input_cols`` are serialized to Python. Texts are never split, regardless of length.
    """
    schema = arrow_schema(output_schema)

    def compute_columns(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in _iter_slices(
                batch if isinstance(batch, tuple) else [batch], slice_bytes
            ):
                yield to_record_batch(func(*chunk), schema).to_struct_array()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    udf = arrow_udf(
        compute_columns, StructType.fromDDL(output_schema)
    ).asNondeterministic()
    return with_struct_fields(df, udf(*input_cols), schema.names)


def flat_map_arrow(
    df: DataFrame,
    func: ArrayFunction,
    output_schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each slice of ``df``. Each call may return any number of rows."""
    schema = arrow_schema(output_schema)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _iter_slices(batch.columns, slice_bytes):
                yield to_record_batch(func(*chunk), schema)

    return df.mapInArrow(map_batches, output_schema)
