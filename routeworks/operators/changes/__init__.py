"""Plan ERP changes for an entire request sheet in one batch.

Planning adds columns to a single DataFrame with one row per valid request, and the change sets are derived
from it. All requests use the same snapshot of the master data. Columns are added in this order:

    steps.with_steps                <phase>_step, <phase>_status, <phase>_open
    targets.match_routings          best, match_problem
    steps.with_material_attributes  blocked, active_boms
    layouts.assign_layouts          layout, description, layout_problem
    routings.decide_targets         target_key, target_description, inactivates
    targets.with_copy_source        source, source_problem
    routings.decide_creations       routing_skip, creates
    components.with_wanted_boms     wanted_boms
    components.decide_components    components_skip, component_boms
    versions.decide_versions        existing_versions, version_skip, version_boms
    steps.with_states               <phase>_state
"""
