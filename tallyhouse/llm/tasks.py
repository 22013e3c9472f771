"""Helpers for running vectorized code on size-bounded chunks inside Spark tasks."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.frames import quoted
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.storage import Storage, make_unique_path

# Intermediate arrays use tens of bytes of memory per byte of text.
CHUNK_BYTES = 2**20
# Spark's default 64 MB batches would be held in several off-heap copies across the JVM and Python.
BATCH_BYTES = 2 * CHUNK_BYTES

Columns = Sequence[pa.Array | np.ndarray | list]

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE = Path(__file__).resolve().parents[1]
_prepared_sessions: WeakSet = WeakSet()


def prepare_session(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext and limit the Arrow batch size.

    A batch size already configured on the session is not overridden.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))
    sc = spark.sparkContext
    # If the package was imported from an archive, that archive was already submitted to Spark.
    if sc in _prepared_sessions or not _PACKAGE.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(_PACKAGE.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE.parent).as_posix(), source.read_bytes()
            )
    path = f"{make_unique_path(spark, _PACKAGE.name)}.zip"
    Storage(spark).write_bytes(path, buffer.getvalue())
    sc.addPyFile(path)
    _prepared_sessions.add(sc)


def temp_column_name() -> str:
    """Return a unique temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def sanitize_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD, as task code expects."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def document_key(id_column: str, text: str) -> Column:
    """Build a key that distinguishes documents with duplicate or null ids. Sorts by id, nulls last."""
    return F.struct(
        F.isnull(id_column).alias("has_no_id"),
        F.col(id_column).alias("id"),
        F.xxhash64(text).alias("text_hash"),
    )


def left_join_results(
    df: DataFrame, join_key: Column, results_df: DataFrame
) -> DataFrame:
    """Left join `df` to `results_df`, matching `join_key` to the first column of `results_df`.

    Hot keys are salted. The columns of `df` are temporarily renamed to avoid name collisions.
    """
    key_column, *result_columns = results_df.columns
    temp_names = [temp_column_name() for _ in df.columns]
    joined_df = skew_aware_join(
        df.select("*", join_key).toDF(*temp_names, key_column), results_df, [key_column]
    )
    return joined_df.select(*temp_names, *result_columns).toDF(
        *df.columns, *result_columns
    )


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Split a batch into row slices. Excluding its last text, each is under `chunk_bytes`."""
    lengths = pc.binary_length(texts).to_numpy()
    chunk_ids = (np.cumsum(lengths) - lengths) // chunk_bytes
    bounds = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(texts)]
    return [slice(start, stop) for start, stop in pairwise(bounds)]


def text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks based on the byte size of their ``text`` column."""
    for batch in batches:
        for row_slice in chunk_slices(batch["text"]):
            yield batch[row_slice]


def make_batch_builder(schema: str) -> Callable[[Columns], pa.RecordBatch]:
    """Return a function that converts columns to a record batch matching `schema`."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def make_batch(columns: Columns) -> pa.RecordBatch:
        arrays = [
            (
                column.cast(dtype)
                if isinstance(column, pa.Array)
                else pa.array(column, dtype)
            )
            for column, dtype in zip(columns, arrow_schema.types, strict=True)
        ]
        return pa.record_batch(arrays, schema=arrow_schema)

    return make_batch


def map_batches(
    df: DataFrame,
    schema: str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
) -> DataFrame:
    """Apply `func` to each partition's batches and return the yielded columns as a DataFrame."""
    prepare_session(df.sparkSession)
    make_batch = make_batch_builder(schema)
    return df.mapInArrow(lambda batches: map(make_batch, func(batches)), schema)


def with_computed_columns(
    df: DataFrame,
    schema: str,
    func: Callable[..., Columns],
    text: Column | str,
    *extra_columns: Column | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in `schema` by applying `func` to chunks of `text` and `extra_columns`.

    Only those input columns are sent to Python workers, and no shuffle is needed.
    """
    prepare_session(df.sparkSession)
    make_batch = make_batch_builder(schema)
    return_type = StructType.fromDDL(schema)

    def apply_in_chunks(*inputs: pa.Array) -> pa.Array:
        slices = chunk_slices(inputs[0], chunk_bytes)
        results = (
            func(*(column[row_slice] for column in inputs)) for row_slice in slices
        )
        return pa.concat_arrays(
            [make_batch(result).to_struct_array() for result in results]
        )

    # Mark the UDF nondeterministic so Spark doesn't re-evaluate it for each filter on its output.
    compute_udf = F.arrow_udf(apply_in_chunks, return_type).asNondeterministic()
    result_column = temp_column_name()
    return (
        df.withColumn(result_column, compute_udf(sanitize_text(text), *extra_columns))
        .withColumns({name: F.col(result_column)[name] for name in return_type.names})
        .drop(result_column)
    )


def edit_texts(
    df: DataFrame, text: str, edits: Column, edit_fn: Callable[[str, list], str]
) -> DataFrame:
    """Replace `text` with ``edit_fn(text, edits)``. Texts without edits never leave the JVM."""

    def apply_edits(texts: pa.Array, edit_lists: pa.Array) -> Columns:
        pairs = zip(texts.to_pylist(), edit_lists.to_pylist())
        return [
            [
                edit_fn(original, changes) if changes else None
                for original, changes in pairs
            ]
        ]

    edited_column = temp_column_name()
    original = F.col(quoted(text))
    df = with_computed_columns(
        df,
        f"{edited_column} string",
        apply_edits,
        F.when(F.size(edits) > 0, original),
        edits,
    )
    return df.withColumn(text, F.coalesce(edited_column, original)).drop(edited_column)


def replace_spans(text: str, spans: list[dict], filler: str = "") -> str:
    """Replace each span with `filler`, formatted with its fields. Overlapping spans are merged."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span["start"]):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], filler.format(**span)]
        cursor = max(cursor, span["end"])
    return "".join(parts) + text[cursor:]
