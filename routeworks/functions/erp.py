"""SQL expressions for ERP table keys and deletion flags."""

from routeworks.functions.text import parse_digits, is_blank, trimmed
from routeworks.rules import PRODUCTION_OPERATION, ROUTING_LIST_TYPE, TRIAL_MARKER

# The ERP has four independent deletion indicators, and each job filters on its own subset of them.
NOT_SOFT_DELETED = "dw_soft_delete_flag = 0"
NOT_DELETED = is_blank("loekz")
LINK_NOT_DELETED = is_blank("link_loekz")
HAS_DELETION_FLAG = "delkz = 'X'"
NO_DELETION_FLAG = "delkz <> 'X'"

IS_ROUTING = f"plnty = '{ROUTING_LIST_TYPE}'"
IS_PRODUCTION_OPERATION = f"vornr = '{PRODUCTION_OPERATION}'"


def counter(cell: str) -> str:
    """A group counter without padding: '07' is '7' and '00' is '0'."""
    return rf"coalesce(regexp_extract({cell}, r'(?Us)^\s*+0*(.*\S)'), '')"


def routing_key(group: str, group_counter: str) -> str:
    """Build the 'group/counter' key that identifies a routing within its material."""
    return f"concat({group}, '/', {group_counter})"


def extract_key_group(key: str) -> str:
    return f"regexp_extract({key}, '(?s)(.*)/')"


def extract_key_counter(key: str) -> str:
    return f"substring_index({key}, '/', -1)"


def route_name(material: str, group_counter: str) -> str:
    """Build the MES route name: the material for counter 1, otherwise 'material-counter'."""
    return f"if(string({group_counter}) = '1', {material}, concat({material}, '-', {group_counter}))"


def alt_bom_number(cell: str) -> str:
    """Parse an alternative BOM number: 0 if blank, null if it contains non-digits."""
    return parse_digits(f"concat('0', {trimmed(cell)})")


def contains_trial_marker(text: str) -> str:
    return f"contains(upper({text}), '{TRIAL_MARKER}')"


def extract_name_prefix(name: str) -> str:
    """Extract the prefix before the first hyphen, which a material shares with all its routes and workflows."""
    return f"substring_index({name}, '-', 1)"
