"""Jobs that ingest a request sheet and its related master data into the warehouse."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from routeworks.functions.relational import union_all
from routeworks.functions.text import is_in
from routeworks.operators import landing, requests
from routeworks.operators.erp.extracts import (
    EXTRACTED_TABLES,
    Extract,
    count_material_rows,
    requested_materials,
)
from routeworks.operators.erp.routings import ROUTING_ID
from routeworks.operators.mes.extracts import count_mes_rows, extract_mes_tables
from routeworks.plans.reports import SUMMARY, count_by, count_where
from routeworks.sources import replicas
from routeworks.sources.master import (
    TABLE_KEYS,
    MasterData,
    conform_to_schema,
    table_path,
    with_key_bucket,
)
from routeworks.sources.schemas import MASTER_TABLES
from routeworks.sources.scratch import run_concurrently, materialize, stage
from routeworks.sources.sheets import SHEET_TABLE
from routeworks.sources.sinks import Report, save_bucketed, write_report


def ingest_requests(sheet: DataFrame) -> Report:
    """Load request files into one table with row ids, all known columns and normalized keys."""
    return {SHEET_TABLE: requests.normalize_requests(sheet)}


def validate_requests(sheet: DataFrame) -> Report:
    """Split a sheet into typed, valid requests and quarantined invalid rows."""
    validated_df = materialize(requests.validate_requests(sheet))
    return {
        "valid": validated_df.filter("error IS NULL").drop("error"),
        "quarantine": requests.get_quarantined_rows(sheet, validated_df),
        SUMMARY: count_by(validated_df, "if(error IS NULL, 'valid', 'invalid')"),
    }


def extract_master_data(sheet: DataFrame, master: MasterData, output: str) -> Report:
    """Write the ERP tables, filtered to the requested materials, to `<output>/extract`.

    The extract uses the data folder layout and includes all work centers, so the sheet's ERP checks can run on it.
    """
    materials = stage(requested_materials(sheet))
    extract = Extract(master, materials)
    tables = {name: extract.table(name) for name in EXTRACTED_TABLES}
    stored_extract = MasterData(
        _store_tables(tables, f"{output}/extract").get, master.plant
    )
    return {"row_counts": count_material_rows(stored_extract, materials)}


def extract_mes_data(sheet: DataFrame, master: MasterData, output: str) -> Report:
    """Write the tool plans, workflows, routes and orders for the requested materials to `<output>/extract`.

    Together with an ERP extract in the same folder, this provides all inputs for the tool plan and workflow jobs.
    """
    materials = stage(requested_materials(sheet))
    stored_extract = MasterData(
        _store_tables(extract_mes_tables(master, materials), f"{output}/extract").get,
        master.plant,
    )
    return {"mes_row_counts": count_mes_rows(stored_extract, materials)}


def land_master_data(spark: SparkSession, feeds: str, output: str) -> Report:
    """Join the replica's feed files into master tables in `<output>/data` and reconcile the row counts.

    Raw rows not used by any master table are written to `<output>/unused`. Every table is fully
    overwritten, so an interrupted load can be completed by rerunning it.
    """
    deduplicated_feeds = {
        feed: replicas.deduplicate_with_counts(df, feed)
        for feed, df in replicas.read_feeds(spark, feeds).items()
    }
    staged_dfs = run_concurrently(
        spark,
        *(partial(stage, df, "source_table") for df in deduplicated_feeds.values()),
    )
    staged_by_feed = dict(zip(deduplicated_feeds, staged_dfs, strict=True))
    get_raw_table = {
        name: replicas.select_raw_table(staged_by_feed[feed], name)
        for name, feed in replicas.FEED_BY_TABLE.items()
    }.get
    stored_tables = _store_tables(
        {
            name: landing.build_master_table(get_raw_table, name)
            for name in landing.BUILDERS
        },
        f"{output}/data",
    )
    unused_by_table = _store_tables(
        landing.find_unused_rows(get_raw_table, stored_tables.get), f"{output}/unused"
    )
    copy_counts = union_all(*(df.select("source_table", "copies") for df in staged_dfs))
    counts = materialize(
        landing.reconcile_row_counts(copy_counts, stored_tables, unused_by_table)
    )
    summary = counts.filter(is_in("table_name", stored_tables)).selectExpr(
        "table_name AS measure", "row_count AS count"
    )
    return {"row_counts": counts, SUMMARY: summary}


def land_from_catalog(spark: SparkSession, replica: str, output: str) -> Report:
    """Build the complete data folder `<output>/data` from the ERP and MES tables in a catalog."""

    def read_table(name: str) -> DataFrame:
        return spark.table(f"{replica}.{name}")

    get_raw_table = replicas.from_catalog(read_table)
    tables = {
        name: build(get_raw_table) for name, build in landing.BUILDERS.items()
    } | {
        "material_plant": read_table("marc"),
        "work_center": landing.work_center(
            read_table("crhd"), read_table("work_center_factors")
        ),
        "production_version": read_table("mkal"),
        "mfg_order": read_table("mfg_order"),
    }
    stored_tables = _store_tables(
        {name: conform_to_schema(df, name) for name, df in tables.items()},
        f"{output}/data",
    )
    return {
        SUMMARY: union_all(
            *(count_where(df, {name: "true"}) for name, df in stored_tables.items())
        )
    }


def bucket_master_data(
    master: MasterData, namespace: str, buckets: int = 1024
) -> Report:
    """Save the master tables to a catalog namespace, optimized for repeated use with --catalog.

    The operations table, by far the largest, is bucketed by routing so jobs can aggregate and join it
    without a shuffle. Tables with a plant column are partitioned by it to enable partition pruning.
    """
    for name in MASTER_TABLES:
        df = master.table(name)
        qualified_name = f"{namespace}.{name}"
        if name == "routing_operation":
            save_bucketed(df, qualified_name, ROUTING_ID, buckets)
        else:
            partition_col = "werks" if "werks" in df.columns else None
            df.write.saveAsTable(
                qualified_name,
                format="parquet",
                mode="overwrite",
                partitionBy=partition_col,
            )
    return {}


def partition_master_data(
    master: MasterData, output: str, buckets: int = 1024
) -> Report:
    """Copy the master tables to the data folder `<output>/data`, optimized for sheets with few materials.

    Each table is hash-partitioned by its key, so checks, plans and uploads read only the partitions needed for their
    materials. Routing headers and routes have two lookup keys and are stored twice; `MasterData` reads one copy.
    """
    if buckets < 1:
        raise ValueError("There must be at least one bucket")
    tables_with_bucket = {
        name: with_key_bucket(master.table(name), name, buckets) for name in TABLE_KEYS
    }
    (partition_col,) = {df.columns[-1] for df in tables_with_bucket.values()}
    stored_tables = _store_tables(
        {name: master.table(name) for name in MASTER_TABLES} | tables_with_bucket,
        f"{output}/data",
        partition_col,
    )
    partitioned_master = MasterData(stored_tables.get)
    return {
        SUMMARY: union_all(
            *(
                count_where(partitioned_master.table(name), {name: "true"})
                for name in stored_tables
            )
        )
    }


def _store_tables(
    tables: Report, folder: str, partition_by: str | None = None
) -> dict[str, DataFrame]:
    """Write tables in the data folder layout and return DataFrames that read the written files."""
    write_report(
        {f"{name}.parquet": df for name, df in tables.items()},
        folder,
        partition_by=partition_by,
    )
    return {
        name: df.sparkSession.read.schema(df.schema).parquet(table_path(folder, name))
        for name, df in tables.items()
    }
