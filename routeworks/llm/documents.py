"""Document keys and shared helpers for adding results to a DataFrame of documents.

All operators follow these rules:

- A document is identified by its `doc_id` and `text`. Rows that share both are duplicates of one document,
  and each gets that document's result. Different texts with the same id are different documents.
- "Earlier" means a lower `doc_id`. A null id is valid and sorts first; the hash of the
  text breaks ties.
- Null text is treated as empty, and an empty input produces an empty result with the usual schema.
- Very long texts are processed whole, with no special handling. Task memory is proportional
  to the longest text in the task.
- Extra input columns never affect internal columns. An output column replaces an input column of the same name.
"""

import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager, suppress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, col, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from routeworks.functions.ordering import Materializer
from routeworks.session import apply_defaults
from routeworks.sources.scratch import new_scratch_path, temporary_folder

DOC_KEY_COLUMNS = ["doc_id", "text_hash"]
TEXT_OR_EMPTY = "coalesce(text, '')"

# Tasks process texts in slices so that NumPy's temporary arrays fit in the CPU cache.
SLICE_BYTES = 1 << 19
_MIN_ROW_BYTES = 1 << 9

# Number of 64-bit words in the `prefilter_by_key` bitmap, independent of input size.
_FILTER_LONGS = 1 << 16

CORPUS_DEFAULTS = {
    # Texts can be long, so limit batches by byte size.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Spark retains the plan string of every past query, and plans that embed a vocabulary are huge.
    "spark.sql.maxPlanStringLength": "128k",
    "spark.sql.ui.explainMode": "simple",
}
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Per session: the number of active writers and the config value from before the first one started.
_shuffle_cleanup_state: dict[SparkSession, tuple[int, str]] = {}
_shuffle_cleanup_lock = threading.Lock()
_JMX_INVOKE_SIGNATURE = (
    "javax.management.ObjectName",
    "java.lang.String",
    "[Ljava.lang.Object;",
    "[Ljava.lang.String;",
)

Columns = Mapping[str, ArrayLike]


def configure_corpus_session(spark: SparkSession) -> SparkSession:
    """Apply `CORPUS_DEFAULTS` and the library defaults without overriding existing cluster settings."""
    for key, value in CORPUS_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return apply_defaults(spark)


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Select only the `DOC_KEY_COLUMNS` and text of each row."""
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        "hash(text) AS text_hash",
        f"{TEXT_OR_EMPTY} AS text",
    )


def join_on_doc_key(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join `docs` (alias `document`) to `results` (alias `fact`) on `DOC_KEY_COLUMNS`. Skewed keys can be split."""
    join_condition = (
        "document.doc_id <=> fact.doc_id AND hash(document.text) = fact.text_hash"
    )
    return docs.alias("document").join(results.alias("fact"), expr(join_condition), how)


def prefilter_by_key(rows: DataFrame, lookup_keys: DataFrame, key: str) -> DataFrame:
    """Keep the `rows` whose `key` (a SQL expression) occurs in `lookup_keys`, allowing false positives.

    Broadcasts a fixed-size bitmap filter without shuffling `rows`, so a later join shuffles only candidate texts.
    """
    slot = f"pmod(xxhash64({key}) >> 6, {_FILTER_LONGS})"
    bit = f"shiftleft(1L, int(xxhash64({key}) & 63))"
    bitmap = lookup_keys.groupBy(expr(slot).alias("filter_slot")).agg(
        expr(f"bit_or({bit}) AS filter_bits")
    )
    return rows.join(
        broadcast(bitmap),
        expr(f"filter_slot = {slot} AND filter_bits & {bit} <> 0"),
        "left_semi",
    )


def enrich_documents(docs: DataFrame, results: DataFrame, **outputs: str) -> DataFrame:
    """Left join `results` and set columns of `docs` from SQL expressions over the `document` and `fact` aliases."""
    columns = {
        name.lower(): col(f"document.`{name.replace('`', '``')}`")
        for name in docs.columns
    }
    columns |= {
        name: expr(expression).alias(name) for name, expression in outputs.items()
    }
    return join_on_doc_key(docs, results, "left").select(*columns.values())


def let_sql(name: str, value: str, body: str) -> str:
    """Build SQL that binds `value` to `name` once for `body`; inside a lambda it would be evaluated per element."""
    return f"aggregate(array(), {value}, (bound, nothing) -> bound, {name} -> {body})"


def release_memory() -> None:
    """Return unused memory to the OS. Python workers outlive their tasks and would otherwise retain peak memory."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def release_driver_memory(spark: SparkSession) -> bool:
    """Release the driver's unused Python and JVM off-heap memory. Return False if the JVM cannot do so.

    The C allocator retains memory freed by the JIT compiler and hundreds of short-lived threads.
    This accumulates over a job with many steps and counts against the driver's memory limit.
    """
    release_memory()
    with suppress(Py4JError):
        jvm = spark._jvm
        new_array = spark.sparkContext._gateway.new_array
        types = new_array(jvm.Class, 4)
        arguments = new_array(jvm.Object, 4)
        mbean_name = jvm.javax.management.ObjectName(
            "com.sun.management:type=DiagnosticCommand"
        )
        command = (
            mbean_name,
            "systemTrimNativeHeap",
            new_array(jvm.Object, 0),
            new_array(jvm.String, 0),
        )
        for index, (name, argument) in enumerate(zip(_JMX_INVOKE_SIGNATURE, command)):
            types[index], arguments[index] = jvm.Class.forName(name), argument
        # Equivalent to `jcmd System.trim_native_heap`. Py4J can only call the method through the public interface.
        invoke = jvm.Class.forName("javax.management.MBeanServer").getMethod(
            "invoke", types
        )
        invoke.invoke(
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(),
            arguments,
        )
        return True
    return False


def iter_batch_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of about `max_bytes`. Texts are never split, and even empty ones count toward the size."""
    cumulative_bytes = np.cumsum(
        np.maximum(pc.binary_length(texts).to_numpy(), _MIN_ROW_BYTES)
    )
    start = 0
    while start < len(texts):
        stop_at_limit = int(
            np.searchsorted(
                cumulative_bytes,
                max_bytes + (cumulative_bytes[start - 1] if start else 0),
                "right",
            )
        )
        stop = max(stop_at_limit, start + 1)
        yield slice(start, stop)
        start = stop


def add_arrow_columns(
    docs: DataFrame,
    func: Callable[..., Columns],
    fields: str,
    *inputs: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add `fields` by applying `func` to Arrow arrays of the texts and of the SQL expressions in `inputs`."""
    spark_schema = StructType.fromDDL(fields)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_batch(*columns: pa.Array) -> pa.Array:
        chunks = (
            func(*(column[row_slice] for column in columns))
            for row_slice in iter_batch_slices(columns[0], slice_bytes)
        )
        results = pa.concat_arrays(
            [
                pa.record_batch(dict(chunk), arrow_schema).to_struct_array()
                for chunk in chunks
            ]
        )
        release_memory()
        return results

    # Mark the UDF nondeterministic, or Spark would evaluate it twice when pushing down a filter on its result.
    result_struct = arrow_udf(compute_batch, spark_schema).asNondeterministic()(
        *map(expr, (TEXT_OR_EMPTY, *inputs))
    )
    temp_column = spark_schema.names[0]
    return docs.withColumn(temp_column, result_struct).withColumns(
        {name: col(temp_column)[name] for name in spark_schema.names}
    )


def flat_map_arrow(
    rows: DataFrame,
    func: Callable[..., tuple[ArrayLike, Columns]],
    fields: str,
    *inputs: str,
) -> DataFrame:
    """Map each row to zero or more rows, replacing the `text` and `inputs` columns with `fields`.

    `func` receives those columns as Arrow arrays and returns each output's input row index and the new columns.
    """
    passthrough_schema = rows.drop("text", *inputs).schema
    spark_schema = StructType(
        [*passthrough_schema.toNullable(), *StructType.fromDDL(fields)]
    )
    arrow_schema = to_arrow_schema(spark_schema)

    def flat_map_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_batch_slices(batch["text"]):
                row_indices, columns = func(
                    *(batch[name][row_slice] for name in ("text", *inputs))
                )
                passthrough = {
                    name: batch[name][row_slice].take(pa.array(row_indices, pa.int64()))
                    for name in passthrough_schema.names
                }
                yield pa.record_batch(passthrough | dict(columns), arrow_schema)
        release_memory()

    return rows.mapInArrow(flat_map_partition, spark_schema)


def save_step(rows: DataFrame) -> DataFrame:
    """Write a step's result to the shared checkpoint directory and clean up its upstream shuffle files.

    The checkpoint survives executor loss. Without the cleanup, shuffle files from every step would stay on
    the executors' disks until garbage collection triggers their removal.
    """
    return _checkpoint_to_parquet(rows, new_scratch_path(rows.sparkSession, "corpus"))


@contextmanager
def interim_steps(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a `save_step` variant whose checkpoints are deleted on exit. DataFrames used later must not depend on them."""
    with temporary_folder(spark, "corpus") as temp_dir:
        yield lambda rows: _checkpoint_to_parquet(
            rows, f"{temp_dir}/{uuid.uuid4().hex}"
        )


def _checkpoint_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    with _shuffle_cleanup_enabled(rows.sparkSession):
        rows.write.parquet(path, compression="zstd")
    release_driver_memory(rows.sparkSession)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle cleanup. The setting is session-wide, so the last concurrent writer restores it."""
    with _shuffle_cleanup_lock:
        active_writers, original_value = _shuffle_cleanup_state.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP_CONF),
        )
        _shuffle_cleanup_state[spark] = active_writers + 1, original_value
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _shuffle_cleanup_lock:
            active_writers, original_value = _shuffle_cleanup_state.pop(spark)
            if active_writers > 1:
                _shuffle_cleanup_state[spark] = active_writers - 1, original_value
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_value)
