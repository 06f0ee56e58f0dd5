"""Ferryline: incremental delivery of files from a shared store to its tenants, on Spark."""

from ferryline.plans.extract import (
    RunResult,
    preview_extract,
    run_extract,
    run_scheduled,
)
from ferryline.plans.request import ExtractRequest
from ferryline.sources.warehouse import Warehouse

__all__ = [
    "ExtractRequest",
    "RunResult",
    "Warehouse",
    "preview_extract",
    "run_extract",
    "run_scheduled",
]
