"""Apply vectorised Python functions to whole texts in chunks of about one megabyte.

This module sets a small Arrow batch size unless the session already has one configured.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, expr, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from liftlog.llm.documents import VALID_UTF8_TEXT

CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 1 << 12

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000


def add_text_columns(
    docs: DataFrame,
    func: Callable[[pa.Array], Sequence],
    schema_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in `schema_ddl`, where `func` maps a chunk of texts to one array per column.

    Only the text is sent to Python, with nulls as empty strings, and no shuffle is needed. Existing
    columns with the same names are replaced.
    """
    _limit_arrow_batch_size(docs.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    # Wrap the UDF in a generator so a downstream filter cannot make Spark evaluate it twice.
    new_columns = inline(array(_build_udf_column(func, schema, chunk_bytes)))
    return docs.drop(*schema.names).select("*", new_columns)


def filter_by_text(
    docs: DataFrame, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Filter rows with a vectorised predicate that returns one boolean per text in a chunk."""
    _limit_arrow_batch_size(docs.sparkSession)
    schema = StructType.fromDDL("passes BOOLEAN")
    return docs.where(
        _build_udf_column(lambda texts: [predicate(texts)], schema, CHUNK_BYTES)[
            "passes"
        ]
    )


def _build_udf_column(
    func: Callable[[pa.Array], Sequence], schema: StructType, chunk_bytes: int
) -> Column:
    fields = list(to_arrow_schema(schema))

    @arrow_udf(schema)
    def annotate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in iter_chunks(batch, chunk_bytes):
                results = zip(func(texts), fields, strict=True)
                arrays = [pa.array(values, field.type) for values, field in results]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
        release_memory()

    return annotate_batches(expr(VALID_UTF8_TEXT))


def map_text_chunks(
    docs: DataFrame, func: Callable[[pa.Array], Sequence], schema_ddl: str
) -> DataFrame:
    """Map each chunk of texts to any number of rows, with `func` returning one array per column."""
    _limit_arrow_batch_size(docs.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in iter_chunks(batch["text"]):
                yield pa.record_batch(list(func(texts)), schema=arrow_schema)
        release_memory()

    return docs.selectExpr(f"{VALID_UTF8_TEXT} AS text").mapInArrow(map_batches, schema)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless it is already configured.

    A batch holds 10,000 whole texts by default and has several off-heap copies. Spark reads the
    setting at execution time, so it must stay set. It does not affect results.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, _BATCH_BYTES)


def release_memory() -> None:
    """Release unused Arrow memory to the OS, since workers would otherwise retain it across tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive size-bounded chunks. An oversized text is kept whole in its own chunk."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        rows_within_limit = (
            np.searchsorted(offsets, offsets[start] + chunk_bytes, "right") - 1 - start
        )
        num_rows = int(np.clip(rows_within_limit, 1, CHUNK_ROWS))
        yield pa.concat_arrays([texts.slice(start, num_rows)]).cast(pa.string())
        start += num_rows


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their byte offsets."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def strings_from_offsets(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from UTF-8 bytes and their offsets."""
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets in a flattened array, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in a flattened list array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def reduce_lists(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each list in the flattened `values` array. Empty lists reduce to 0."""
    non_empty = np.diff(offsets) > 0
    result = np.zeros((len(non_empty), *values.shape[1:]), values.dtype)
    result[non_empty] = ufunc.reduceat(values, offsets[:-1][non_empty])
    return result
