"""Joins that match requests to candidate routings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from routeworks.functions.relational import null_safe_join


def join_on_description(
    requests: DataFrame,
    routings: DataFrame,
    on: Sequence[str],
    search_exprs: Sequence[str],
) -> DataFrame:
    """Inner join on the `on` columns, keeping rows where the routing's `description` contains all `search_exprs`.

    A material has a few dozen routings, so the fan-out per request is small. The substring filters are
    pushed into the join, and adaptive query execution handles skew from frequently requested materials.
    """
    joined = null_safe_join(requests, routings, on, "inner")
    return joined.filter(
        " AND ".join(f"contains(description, {expr})" for expr in search_exprs)
    )


def find_routings(
    requests: DataFrame, routings: DataFrame, search_exprs: Sequence[str]
) -> DataFrame:
    """Join each request to its candidate routings.

    A request with a `request_key` matches only that routing. Other requests match routings that have
    the `resource` in `work_centers` and all `search_exprs` in their description. Each routing is exploded
    to one row for its key and one per work center, so a single join handles both cases.
    """
    routing_index = routings.selectExpr(
        "* EXCEPT (work_centers)",
        "posexplode(array_prepend(work_centers, routing_key)) AS (index, entry)",
    ).selectExpr("* EXCEPT (index)", "index = 0 AS by_key")
    lookups = requests.selectExpr(
        "*",
        "request_key IS NOT NULL AS by_key",
        "coalesce(request_key, resource) AS entry",
    )
    fallback_exprs = [f"if(by_key, '', {expr})" for expr in search_exprs]
    return join_on_description(
        lookups, routing_index, ["material", "by_key", "entry"], fallback_exprs
    ).drop("by_key", "entry")
