"""Jobs that plan a request sheet against the ERP and apply the plan to stored tables."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame

from routeworks.functions.erp import extract_key_counter, extract_key_group
from routeworks.operators.changes import (
    capacities,
    components,
    donors,
    layouts,
    resources,
    review,
    routings,
    steps,
    targets,
    versions,
)
from routeworks.operators.changes.history import (
    validate_with_cell_statuses,
    with_history,
)
from routeworks.operators.changes.steps import SELECT_ALL, FAILED, Selection
from routeworks.operators.erp.extracts import Extract
from routeworks.operators.erp.routings import catalog_routings, routing_catalog
from routeworks.operators.erp.versions import versions_by_routing
from routeworks.operators.requests import (
    annotate_sheet,
    distinct_lookup_keys,
    requested_resources,
    validate_requests,
)
from routeworks.plans.reports import SUMMARY, count_by
from routeworks.rules import ADD, PRODUCTION_BOM_USAGE, ROUTING_LIST_TYPE
from routeworks.sources.master import MasterData
from routeworks.sources.scratch import run_concurrently, materialize, stage
from routeworks.sources.sheets import SHEET_TABLE
from routeworks.sources.sinks import Report
from routeworks.sources.stored import PARTITIONS, PartitionedTable, SnapshotTable

# A replaced routing may be the copy source of its replacement, so it is inactivated only after the copy.
_REPLACEMENT_ORDER = {
    "2_routing_inserts": "1_routing_inserts",
    "3_setup_updates": "2_setup_updates",
    "4_operation_updates": "3_operation_updates",
    "5_component_allocations": "4_component_allocations",
    "1_routing_updates": "5_routing_updates",
}


class ChangePlan:
    """Change plan for a sheet's requests, with each stage built lazily on first access.

    The constructor validates the selected rows and builds the routing catalog for their materials, each
    once. If `run_log` is given, steps completed in earlier runs are not planned again.
    """

    catalog_columns = targets.PLANNING_COLUMNS
    validate = staticmethod(validate_requests)

    def __init__(
        self,
        sheet: DataFrame,
        master: MasterData,
        selection: Selection = SELECT_ALL,
        run_log: DataFrame | None = None,
    ):
        self.sheet, self.phases = sheet, selection.phases
        selected_df = selection.apply(
            self.validate(sheet)
            if run_log is None
            else validate_with_cell_statuses(sheet)
        )
        self.requests, (self.master, self.catalog) = run_concurrently(
            sheet.sparkSession,
            lambda: materialize(
                selected_df if run_log is None else with_history(selected_df, run_log)
            ),
            lambda: self._load(selected_df, master),
        )
        self.valid = steps.with_steps(
            self.requests.filter("error IS NULL"), self.phases
        )
        self.invalid = self.requests.filter("error IS NOT NULL")

    def _load(
        self, requests: DataFrame, master: MasterData
    ) -> tuple[MasterData, DataFrame]:
        """Return the master data filtered to the requested materials, and its routing catalog."""
        lookup_keys = stage(distinct_lookup_keys(requests, ["material", "resource"]))
        extract = Extract(master, lookup_keys)
        catalog = routing_catalog(extract, searched=requested_resources(lookup_keys))
        return extract, materialize(catalog.select(*self.catalog_columns))

    @cached_property
    def targets(self) -> DataFrame:
        """Valid requests matched to their existing target routings."""
        matched_df = targets.match_routings(self.valid, self.catalog)
        return routings.decide_targets(
            layouts.assign_layouts(
                steps.with_material_attributes(matched_df, self.master)
            )
        )

    @cached_property
    def routings(self) -> DataFrame:
        """`targets` with the routing phase decisions added."""
        copy_sources = targets.resolve_copy_sources(self.valid, self.catalog)
        return routings.decide_creations(
            targets.with_copy_source(self.targets, copy_sources)
        )

    @cached_property
    def components(self) -> DataFrame:
        """`routings` with the components phase decisions added."""
        return components.decide_components(components.with_wanted_boms(self.routings))

    @cached_property
    def decisions(self) -> DataFrame:
        """`components` with the version phase decisions and the state of each step added."""
        return steps.with_states(versions.decide_versions(self.components, self.master))

    def report(self, decisions: DataFrame) -> Report:
        """Return the plan table and the sheet annotated with planned copy sources and input errors."""
        plan_df = materialize(
            review.build_plan_table(decisions, self.invalid, self.phases)
        )
        annotations = plan_df.selectExpr(
            "row_id",
            "copy_from AS copy_from_planned",
            f"regexp_replace(errors, '^input', '{FAILED}') AS result_input",
        )
        return {
            "plan": plan_df.orderBy("row_id"),
            SHEET_TABLE: annotate_sheet(self.sheet, annotations),
        }


class CapacityPlan(ChangePlan):
    """Change plan whose catalog also includes the operations targeted by capacity updates."""

    catalog_columns = (*targets.PLANNING_COLUMNS, *capacities.CATALOG_COLUMNS)


class ResourcePlan(ChangePlan):
    """A plan of the routings that a sheet's Change Resource requests would add."""

    validate = staticmethod(resources.validate_resource_changes)


def plan_changes(
    sheet: DataFrame, master: MasterData, selection: Selection = SELECT_ALL
) -> Report:
    """Dry run: show each request's steps, source, target, skips and warnings. Earlier runs are ignored."""
    plan = ChangePlan(sheet, master, selection)
    decisions = materialize(plan.decisions)
    return {
        **plan.report(decisions),
        "steps": steps.build_request_steps(
            plan.valid, plan.master, plan.phases
        ).orderBy("run_order"),
        "warnings": review.build_plan_warnings(decisions),
        "collisions": review.find_request_conflicts(decisions),
        SUMMARY: count_by(
            plan.requests, "if(error IS NULL, 'planned: ' || action, 'invalid')"
        ),
    }


def change_sets(
    decisions: DataFrame,
    master: MasterData,
    run_date: date,
    reserved_versions: DataFrame | None = None,
) -> Report:
    """Build the ERP change sets as tables numbered in the order they must be applied, deletes first.

    A new routing's key comes from `target_key` if the caller has populated it.
    """
    key_exprs = (
        f"{extract_key_group('target_key')} AS routing_group",
        f"{extract_key_counter('target_key')} AS group_counter",
    )
    routing_keys = decisions.selectExpr("row_id", "material", *key_exprs)
    deletes = materialize(
        versions.plan_version_deletes(decisions.filter("version_open"), master)
    )
    allocations, inserts = run_concurrently(
        decisions.sparkSession,
        lambda: materialize(components.plan_component_allocations(decisions, master)),
        lambda: materialize(
            versions.plan_version_inserts(decisions, deletes, master, reserved_versions)
        ),
    )
    headers = routings.plan_routing_creations(decisions.filter("creates"))
    return {
        "1_routing_updates": routings.plan_routing_inactivations(
            decisions.filter("inactivates")
        ).selectExpr("row_id", "material", *key_exprs, "delkz", "statu"),
        "2_routing_inserts": routing_keys.join(
            headers.select("row_id", "source_key", "description", "status", "alt_bom"),
            "row_id",
        ),
        "3_setup_updates": routing_keys.join(
            routings.plan_setup_defaults(decisions, master), "row_id"
        ),
        "4_operation_updates": routing_keys.join(
            routings.plan_operation_changes(decisions, master), "row_id"
        ),
        "5_component_allocations": routing_keys.join(allocations, "row_id"),
        "6_version_deletes": deletes.filter("verid IS NOT NULL").selectExpr(
            "row_id", "material", *key_exprs, "verid", "alt_bom", "version_text"
        ),
        "7_version_inserts": inserts.filter("error IS NULL").selectExpr(
            "row_id",
            "material",
            *key_exprs,
            "verid",
            "alt_bom",
            "version_text",
            f"'{ROUTING_LIST_TYPE}' AS list_type",
            f"'{PRODUCTION_BOM_USAGE}' AS bom_usage",
            f"DATE '{run_date:%Y-%m-%d}' AS valid_from",
            "DATE '9999-12-31' AS valid_to",
        ),
        "component_tally": components.summarize_allocations(decisions, allocations),
        "version_errors": inserts.filter("error IS NOT NULL").drop("verid"),
    }


def build_change_sets(
    sheet: DataFrame,
    master: MasterData,
    selection: Selection = SELECT_ALL,
    run_date: date | None = None,
) -> Report:
    """Write the change sets for a whole sheet without logging a run. New routings have no counter yet."""
    plan = ChangePlan(sheet, master, selection)
    decisions = materialize(plan.decisions)
    step_states = steps.explode_steps(
        decisions, plan.phases, state="state", skip_reason="skip"
    )
    return {
        **change_sets(decisions, plan.master, run_date or date.today()),
        "skipped": step_states.filter("skip_reason IS NOT NULL").drop("state"),
        SUMMARY: count_by(step_states, "step || ': ' || state"),
    }


def store_routing_changes(sheet: DataFrame, master: MasterData, path: str) -> DataFrame:
    """Merge a sheet's creations and inactivations into the table at `path`, initialized from the routing catalog."""
    table = SnapshotTable(sheet.sparkSession, path)
    stored_df, decisions = run_concurrently(
        sheet.sparkSession,
        lambda: table.read_or_create(
            routings.to_stored_routings(catalog_routings(master))
        ),
        lambda: materialize(
            ChangePlan(sheet, master).routings.select(*routings.OUTCOME_COLUMNS)
        ),
    )
    return table.commit(routings.merge_routing_changes(stored_df, decisions, master))


def plan_version_changes(
    sheet: DataFrame, master: MasterData
) -> tuple[DataFrame, DataFrame]:
    """Return a sheet's version deletes and inserts. The inserted version numbers depend on the deletes."""
    plan = ChangePlan(sheet, master)
    decisions = materialize(plan.decisions.select(*versions.OUTCOME_COLUMNS))
    deletes = versions.plan_version_deletes(decisions, plan.master)
    return deletes, versions.plan_version_inserts(decisions, deletes, plan.master)


def store_version_changes(sheet: DataFrame, master: MasterData, path: str) -> DataFrame:
    """Merge a sheet's version changes into the table at `path`, initialized from the live versions."""
    table = SnapshotTable(sheet.sparkSession, path)
    stored_df, changes = run_concurrently(
        sheet.sparkSession,
        lambda: table.read_or_create(
            versions.to_stored_versions(versions_by_routing(master))
        ),
        lambda: plan_version_changes(sheet, master),
    )
    return table.commit(versions.merge_version_changes(stored_df, *changes))


def apply_routing_changes(sheet: DataFrame, master: MasterData, output: str) -> Report:
    """Merge the planned creations and inactivations into the stored table `<output>/routings`."""
    return {
        SUMMARY: count_by(
            store_routing_changes(sheet, master, f"{output}/routings"), "change"
        )
    }


def apply_version_changes(sheet: DataFrame, master: MasterData, output: str) -> Report:
    """Merge the planned version deletes and inserts into the stored table `<output>/versions`."""
    stored_df = store_version_changes(sheet, master, f"{output}/versions")
    return {SUMMARY: count_by(stored_df, "if(row_id IS NULL, 'kept', 'added')")}


def change_capacities(
    sheet: DataFrame,
    master: MasterData,
    output: str,
    dry_run: bool = False,
    partitions: int = PARTITIONS,
) -> Report:
    """Apply the capacities of Add requests to their matching routings in the stored table `<output>/operations`.

    The table is initialized from the replica's operations and is read instead of them on later runs, so requests
    are compared with the stored values. A dry run only reports what would change.
    """
    table = PartitionedTable(
        sheet.sparkSession, f"{output}/operations", "plnnr", partitions
    )
    if table.exists():
        master = master.with_table("routing_operation", table.read())
    plan = CapacityPlan(sheet, master, Selection(action=ADD))
    adds = plan.targets.select(
        "row_id",
        "material",
        "capacity",
        "blocked",
        "best",
        "active_count",
        "match_problem",
    )
    adds = materialize(adds)
    outcomes = materialize(capacities.compute_quantity_outcomes(adds, plan.catalog))
    report_df = outcomes.select(
        "row_id", "role", "routing_key", "plnkn", "old_qty", "new_qty", "outcome"
    )
    report = {
        "outcomes": report_df,
        "conflicts": report_df.filter(f"outcome = '{capacities.CONFLICT}'").selectExpr(
            "* EXCEPT (outcome)",
            "'other requests want another quantity for this operation' AS reason",
        ),
        "left_out": annotate_sheet(
            sheet, capacities.left_out(adds, plan.invalid, outcomes), "inner"
        ),
        SUMMARY: count_by(outcomes, "outcome"),
    }
    if dry_run:
        return report
    updates = capacities.build_quantity_updates(outcomes)
    table.create_if_absent(master.table("routing_operation"))
    table.merge(
        updates, lambda stored_df: capacities.merge_quantities(stored_df, updates)
    )
    return {**report, "operation_updates": updates}


def change_resources(
    sheet: DataFrame,
    master: MasterData,
    dry_run: bool = False,
    run_date: date | None = None,
) -> Report:
    """Move materials to other machines: each Change Resource request adds a routing and deletes one, or neither.

    The change sets are numbered in the order of applying them, and refer to the rows of `request_pairs`.
    Other requests of the sheet and earlier runs are ignored. A dry run writes no change sets.
    """
    plan = ResourcePlan(sheet, master)
    decisions = materialize(
        resources.decide_replacements(plan.decisions, plan.catalog, plan.master)
    )
    outcomes = resources.replacement_outcomes(decisions, plan.invalid)
    not_replaced_df = outcomes.filter(f"NOT {resources.IS_REPLACED}").select(
        "row_id", "outcome", "reason"
    )
    report = {
        "outcomes": outcomes.drop("reason"),
        "request_pairs": resources.to_request_pairs(sheet, decisions).orderBy("row_id"),
        "left_out": annotate_sheet(sheet, not_replaced_df, "inner"),
        SUMMARY: count_by(outcomes, "outcome"),
    }
    if dry_run:
        return report
    changes = change_sets(
        resources.to_decision_pairs(decisions), plan.master, run_date or date.today()
    )
    return report | {
        _REPLACEMENT_ORDER.get(name, name): df for name, df in changes.items()
    }


def suggest_donor_routings(
    sheet: DataFrame,
    master: MasterData,
    likeness: donors.Likeness = donors.Likeness(),
    most: int = 3,
) -> Report:
    """Suggest routings to copy from other materials for Add requests whose material has no eligible routing."""
    adds = ChangePlan(sheet, master, Selection(action=ADD)).routings
    suggestions = materialize(donors.suggest_donors(adds, master, likeness, most))
    status_expr = "if(rank = 0, 'requests without a donor', 'requests with a donor')"
    return {
        "suggestions": suggestions.orderBy("row_id", "rank"),
        SUMMARY: count_by(suggestions.filter("rank <= 1"), status_expr),
    }
