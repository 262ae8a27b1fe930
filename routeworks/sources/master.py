"""Access to the ERP and MES tables of a plant."""

import re
from collections.abc import Callable, Sequence
from functools import cache
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from routeworks.functions.erp import extract_name_prefix
from routeworks.functions.text import cleaned, quoted, strip_leading_zeros
from routeworks.rules import DEFAULT_PLANT
from routeworks.sources.schemas import SCHEMAS, require_columns

# Tables that support key lookups, each with a mapping from key name to SQL expression.
_MATERIAL_KEY = {"material": strip_leading_zeros("matnr")}
TABLE_KEYS = {
    "material_plant": _MATERIAL_KEY,
    "routing_header": _MATERIAL_KEY | {"plnnr": "plnnr"},
    "material_bom": _MATERIAL_KEY,
    "production_version": _MATERIAL_KEY,
    "routing_operation": {"plnnr": "plnnr"},
    "tool_plan_matrix": {"material": cleaned("matrix_name")},
    "workflow_revision": {"stem": extract_name_prefix("workflow_name")},
    "erp_route": {
        "erp_route_id": "erp_route_id",
        "erp_route_base_id": "erp_route_base_id",
    },
    "mfg_order": {"workflow_id": "workflow_id"},
}

# These tables may be hash-partitioned by key. The partition column's name encodes the number of buckets.
# A second key stores another copy of every row in the same number of buckets, numbered after those of the first.
_BUCKET_COLUMN_PATTERN = re.compile(r"bucket_of_([0-9]+)")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a landed table with its declared schema, without validating the files against it."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty DataFrame with the table's schema. `limit(0)` lets Spark optimize away joins with it."""
    return spark.createDataFrame([], SCHEMAS[name]).limit(0)


def conform_to_schema(rows: DataFrame, name: str) -> DataFrame:
    """Select and cast the declared columns (e.g. warehouse decimals to doubles), preserving any bucket column."""
    schema = StructType.fromDDL(SCHEMAS[name])
    require_columns(rows, schema.names, name)
    return rows.selectExpr(
        *(
            f"cast({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in schema
        ),
        *_get_bucket_spec(rows),
    )


def with_key_bucket(rows: DataFrame, name: str, num_buckets: int) -> DataFrame:
    """Append a bucket column to partition by, emitting each row once per key in `TABLE_KEYS`. See `MasterData.near`."""
    bucket_exprs = (
        _bucket_expr(key_expr, index, num_buckets)
        for index, key_expr in enumerate(TABLE_KEYS[name].values())
    )
    return rows.selectExpr(
        "*", f"explode(array({', '.join(bucket_exprs)})) AS bucket_of_{num_buckets}"
    )


def _bucket_expr(key_expr: str, key_index: int, num_buckets: int) -> str:
    return f"int(pmod(xxhash64({key_expr}), {num_buckets})) + {key_index * num_buckets}"


def _get_bucket_spec(rows: DataFrame) -> dict[str, int]:
    """Map the table's bucket column, if it has one, to its number of buckets."""
    return {
        name: int(match[1])
        for name in rows.columns
        if (match := _BUCKET_COLUMN_PATTERN.fullmatch(name))
    }


class MasterData:
    """Lazily loaded master tables and the plant that the jobs run for.

    If the tables are filtered to a subset of materials, `whole` refers to the unfiltered master data.
    """

    def __init__(
        self,
        loader: Callable[[str], DataFrame],
        plant: str = DEFAULT_PLANT,
        whole: Self | None = None,
    ):
        self._load = cache(loader)
        self.plant = plant
        self.whole = whole or self

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str,
        plant: str = DEFAULT_PLANT,
        verify: bool = True,
    ) -> Self:
        """Load tables stored as `<folder>/<name>.parquet`.

        With `verify`, a missing declared column raises an error instead of being read as nulls.
        This costs one small Spark job per table.
        """
        if verify:
            return cls(
                lambda name: conform_to_schema(
                    spark.read.parquet(table_path(folder, name)), name
                ),
                plant,
            )
        return cls(lambda name: read_table(spark, folder, name), plant)

    @classmethod
    def from_catalog(
        cls, spark: SparkSession, namespace: str, plant: str = DEFAULT_PLANT
    ) -> Self:
        """Load tables or views named `<namespace>.<name>` from any catalog available to the session."""
        return cls(
            lambda name: conform_to_schema(spark.table(f"{namespace}.{name}"), name),
            plant,
        )

    def with_table(self, name: str, rows: DataFrame) -> "MasterData":
        """Return a copy of this master data with one table replaced by `rows`."""
        return MasterData(
            lambda table_name: rows if table_name == name else self._load(table_name),
            self.plant,
        )

    def table(self, name: str) -> DataFrame:
        df = self._load(name)
        for bucket_column, num_buckets in _get_bucket_spec(df).items():
            df = df.filter(f"{bucket_column} < {num_buckets}").drop(bucket_column)
        return df

    def at_plant(self, name: str) -> DataFrame:
        """Filter an ERP table to the plant and add `material` in the format used by requests and the MES."""
        return self._of_plant(self.table(name))

    def near(self, rows: DataFrame, **keys: str) -> "MasterData":
        """Return master data partition-pruned to the given keys, each a SQL expression over `rows`.

        All matching rows are retained; others may be dropped. Tables not partitioned by one of the keys are read in
        full, without evaluating `rows`. The distinct bucket ids are collected up front, because Spark silently
        skips dynamic partition pruning in any plan where it cannot reuse a broadcast.
        """

        @cache
        def collect_bucket_ids(
            key_expr: str, key_index: int, num_buckets: int
        ) -> list[int]:
            return sorted(
                bucket
                for (bucket,) in rows.selectExpr(
                    _bucket_expr(key_expr, key_index, num_buckets)
                )
                .distinct()
                .collect()
            )

        def load_pruned_table(name: str) -> DataFrame:
            df = self._load(name)
            pruning_keys = [
                (keys[key], index)
                for index, key in enumerate(TABLE_KEYS.get(name, ()))
                if key in keys
            ]
            if not (pruning_keys and _get_bucket_spec(df)):
                return df
            ((bucket_column, num_buckets),) = _get_bucket_spec(df).items()
            return df.filter(
                col(bucket_column).isin(
                    collect_bucket_ids(*pruning_keys[0], num_buckets)
                )
            ).drop(bucket_column)

        return MasterData(load_pruned_table, self.plant, self.whole)

    def keyed(
        self, name: str, keys: DataFrame, join_columns: Sequence[str]
    ) -> DataFrame:
        """Semi-join an ERP table with `keys`. A table with a plant column is first prepared as in `at_plant`.

        `join_columns` should include one of the table's keys so that `near` can prune partitions.
        """
        df = self.near(keys, **{column: column for column in join_columns}).table(name)
        df = self._of_plant(df) if "werks" in df.columns else df
        return df.join(keys, list(join_columns), "left_semi").select(*df.columns)

    def _of_plant(self, rows: DataFrame) -> DataFrame:
        return rows.filter(f"werks = {quoted(self.plant)}").selectExpr(
            "*", f"{_MATERIAL_KEY['material']} AS material"
        )
