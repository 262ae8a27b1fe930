"""One-call queries: each takes a session and a data folder and returns one flat table.

The folder holds the master tables, the sheet `change_requests`, the `run_log` and, for landing, the feeds, each
as `<name>.parquet`. A query shares its operators with the job of the same name in `routeworks.plans`,
which also writes the audits and summaries. Queries that store something do so in the checkpoint folder.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from routeworks.queries import (
    changes,
    checks,
    erp,
    insights,
    landing,
    predictions,
    requests,
    streams,
    tool_plans,
    workflows,
)


def by_name() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every query of this package under its function's name."""
    modules = (
        landing,
        requests,
        checks,
        erp,
        tool_plans,
        workflows,
        changes,
        insights,
        streams,
        predictions,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
