"""Validate a stream of incoming requests."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from routeworks.operators.checks.materials import with_material_counts
from routeworks.operators.checks.routings import (
    prepare_condition_requests,
    routing_condition,
)
from routeworks.operators.erp.boms import alt_bom_counts
from routeworks.operators.erp.materials import materials_at_plant
from routeworks.operators.erp.routings import routing_resources
from routeworks.operators.requests import get_quarantined_rows, validate_requests
from routeworks.sources.master import MasterData
from routeworks.sources.scratch import run_concurrently, stage
from routeworks.sources.stored import BatchTable
from routeworks.streaming.arrivals import run_stream

_CHECK_RESULT_COLUMNS = ("skip", "routing_group", "group_counter", "alt_bom_count")

# Hashing materials into a fixed number of buckets bounds the size of each batch's IN filter.
_NUM_BUCKETS = 4096
_BUCKET_EXPR = f"pmod(hash(material), {_NUM_BUCKETS})"
_ROW_GROUP_BYTES = 4 << 20


def check_arriving_requests(
    requests: DataFrame, master: MasterData, output: str, interval: str | None = None
) -> DataFrame:
    """Append every request's result to `<output>/checked`, and raw invalid requests to `<output>/quarantine`.

    Master data is staged once at stream startup. Each batch reads only the buckets containing its materials.
    """
    spark = requests.sparkSession
    checked_table = BatchTable(spark, f"{output}/checked")
    quarantine_table = BatchTable(spark, f"{output}/quarantine")
    lookups = (
        routing_resources(master),
        materials_at_plant(master),
        alt_bom_counts(master),
    )
    staged_lookups = run_concurrently(
        spark, *(partial(store_by_material, lookup) for lookup in lookups)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        prepared_requests = prepare_condition_requests(batch_df)
        resources, materials, bom_counts = read_matching_buckets(
            prepared_requests, *staged_lookups
        )
        check_results = with_material_counts(
            routing_condition(prepared_requests, resources, materials), bom_counts
        )
        validated_df = validate_requests(batch_df, "submitted_at").join(
            check_results, "row_id"
        )
        result_exprs = (
            f"CASE WHEN error IS NULL THEN {name} END AS {name}"
            for name in _CHECK_RESULT_COLUMNS
        )
        checked_df = checked_table.write(
            batch_id,
            validated_df.selectExpr("row_id", "submitted_at", "error", *result_exprs),
        )
        quarantine_table.write(batch_id, get_quarantined_rows(batch_df, checked_df))

    run_stream(requests, process_batch, f"{output}/progress/intake", interval)
    return checked_table.read()


def store_by_material(rows: DataFrame) -> DataFrame:
    """Stage rows sorted by material hash bucket (`slot`), using small row groups to enable data skipping."""
    sorted_df = (
        rows.withColumn("slot", expr(_BUCKET_EXPR))
        .repartitionByRange("slot")
        .sortWithinPartitions("slot")
    )
    return stage(sorted_df, options={"parquet.block.size": _ROW_GROUP_BYTES})


def read_matching_buckets(
    requests: DataFrame, *staged_dfs: DataFrame
) -> list[DataFrame]:
    """Filter each table from `store_by_material` to the buckets containing the requested materials."""
    bucket_ids = [
        str(bucket)
        for (bucket,) in requests.selectExpr(_BUCKET_EXPR).distinct().collect()
    ]
    return [
        df.filter(f"slot IN ({', '.join(bucket_ids) or 'NULL'})").drop("slot")
        for df in staged_dfs
    ]
