"""Plant-specific codes and limits shared across jobs."""

DEFAULT_PLANT = "1901"

# Request actions and departments (moulding, assembly, plating, stamping).
ADD = "Add"
DELETE = "Delete"
ASSIGN = "Assign Components"
ACTIONS = (ADD, DELETE, ASSIGN)
DEPARTMENTS = ("MD", "AS", "PLT", "STP")
ALL_BOMS = "ALL BOM"

# Codes that identify an operation's role within its routing.
PRODUCTION_OPERATION = "0020"
PACKING_OPERATION = "0030"
SORTING_MARKER = "YMHI"
TRIAL_MARKER = "TRIAL"
FINAL_CONTROL_KEY = "PP94"
TRIAL_CONTROL_KEY = "ZP04"

# ERP codes: task list type, routing statuses, material status, BOM usage and status.
ROUTING_LIST_TYPE = "N"
RELEASED_STATUS = "4"
INACTIVE_STATUS = "1"
DISCONTINUED_STATUS = "E3"
PRODUCTION_BOM_USAGE = "1"
ACTIVE_BOM_STATUS = "01"

# ERP field widths.
MATERIAL_WIDTH = 18
COUNTER_WIDTH = 2
TEXT_LIMIT = 40

# Standard setup, machine and labor time for a production operation, and the tolerance for comparing quantities.
STANDARD_VALUE = 1
STANDARD_UNIT = "H"
TOLERANCE = 0.001
