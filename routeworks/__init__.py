"""Spark jobs that check, plan and reconcile changes to manufacturing master data."""

from routeworks.session import build_session
from routeworks.sources.master import MasterData
from routeworks.sources.sheets import read_sheet

__all__ = ["MasterData", "build_session", "read_sheet"]
