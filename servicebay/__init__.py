"""Spark jobs for a chain of vehicle service centers: billing, reports, checks and writes."""

from servicebay.operators.rules import RuleViolation
from servicebay.session import build_session
from servicebay.sources.database import Database
from servicebay.sources.store import Store
from servicebay.sources.tables import Tables, open_tables

__all__ = [
    "Database",
    "RuleViolation",
    "Store",
    "Tables",
    "build_session",
    "open_tables",
]
