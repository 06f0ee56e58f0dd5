"""Extract request settings and their serialisation for resuming a run."""

import json
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, fields, replace
from datetime import datetime
from typing import Any

from ferryline.operators.batches import DEFAULT_BATCH_SIZE, resolve_batch_size
from ferryline.operators.constraints import UNIQUE_NAME, PARENT_FOREIGN_KEY, Constraint
from ferryline.operators.selection import (
    Selector,
    Steps,
    all_ancestors,
    direct_parents,
    eligible_children,
    eligible_roots,
)
from ferryline.operators.windows import DELTA, Lookback, validate_run_type
from ferryline.plans.failures import SETUP_CHECKS

# These settings don't affect which rows are selected, so they can be overridden on resume.
_OVERRIDABLE_ON_RESUME = {"batch_size", "by_source", "checks", "keep_going"}


@dataclass(frozen=True)
class ExtractRequest:
    """Settings for a single extract run.

    Attributes:
        run_type: ``Delta`` reads incrementally from each table's watermark; ``Full`` ignores it.
        tenant: Run this tenant regardless of its extract flag. None means all enabled tenants.
        table: Run only the config with this name.
        source_table: Run only the configs that copy from this source table.
        metadata_table: Run only the configs that read this metadata table.
        unit: Copy only this business unit's changes, without advancing any watermark.
        batch_size: Rows per batch for logging, ``constraints`` checks and write failure handling.
        run_id: The run's id. If it is already logged, that run is resumed with its saved settings.
        started_at: Reference time for computing extract windows. None means now.
        barred: Blob ids to exclude, even as parents, in addition to the warehouse's exclusions.
        steps: The row selector for each step.
        lookback: How far back to read when there is no watermark.
        refresh: Also replace existing blobs with newer versions, in tables that include updates.
        point_in_time: Read only the metadata captured as of ``started_at``.
        constraints: Constraints on new rows. A violation rejects the row's whole batch.
        by_source: Copy and publish one source table at a time, so that a crash loses less work.
        checks: What to validate before copying a table: its ``name``, its tenant's ``units``,
            its source and metadata ``tables``, and the ``columns`` it references.
        keep_going: If a check finds a fatal error, still copy all valid tables, and return the
            ``Failed`` run instead of raising.
        max_failed_batches: Number of failed batch writes in a step after which the failure is
            treated as systemic and the rest of the step is deferred to a later run.
    """

    run_type: str = DELTA
    tenant: str | None = None
    table: str | None = None
    source_table: str | None = None
    metadata_table: str | None = None
    unit: str | None = None
    batch_size: int | None = DEFAULT_BATCH_SIZE
    run_id: str | None = None
    started_at: datetime | None = None
    barred: Collection[str] = ()
    steps: Steps = Steps()
    lookback: Lookback = Lookback()
    refresh: bool = False
    point_in_time: bool = False
    constraints: Sequence[Constraint] = ()
    by_source: bool = False
    checks: Collection[str] = SETUP_CHECKS
    keep_going: bool = False
    max_failed_batches: int = 20

    def __post_init__(self) -> None:
        validate_run_type(self.run_type)
        if not set(self.checks) <= set(SETUP_CHECKS):
            raise ValueError(f"the checks are {', '.join(SETUP_CHECKS)}")

    def to_json(self) -> str:
        """Serialise the settings for the run header. Functions are stored by qualified name."""
        return json.dumps(self._described())

    def resuming(self, saved_json: str) -> "ExtractRequest":
        """Return a copy with settings left at their defaults restored from ``saved_json``.

        Raises ``ValueError`` if the request conflicts with the saved settings or omits a custom
        function that they reference.
        """
        requested = self._described()
        defaults = ExtractRequest()._described()
        restored = {}
        for name, value in json.loads(saved_json).items():
            if requested[name] == value:
                continue
            if requested[name] == defaults[name]:
                restored[name] = _deserialize_setting(name, value)
            elif name not in _OVERRIDABLE_ON_RESUME:
                raise ValueError(
                    f"run {self.run_id} has {name} {value}, not {requested[name]}"
                )
        return replace(self, **restored)

    def _described(self) -> dict[str, Any]:
        settings = {field.name: getattr(self, field.name) for field in fields(self)}
        del settings["run_id"], settings["started_at"]
        steps = self.steps
        parents_by_table = self.steps.parents_by_table
        return settings | {
            "unit": self.unit and self.unit.upper(),
            "batch_size": resolve_batch_size(self.batch_size),
            "barred": sorted({stream_id.upper() for stream_id in self.barred}),
            "steps": [
                *map(_name_of, (steps.roots, steps.parents, steps.children)),
                {
                    table: _name_of(selector)
                    for table, selector in parents_by_table.items()
                },
            ],
            "lookback": asdict(self.lookback),
            "constraints": sorted(
                _name_of(constraint.offenders) for constraint in self.constraints
            ),
            "checks": sorted(self.checks),
        }


def _name_of(function: Selector) -> str:
    func_or_class = function if hasattr(function, "__qualname__") else type(function)
    return f"{func_or_class.__module__}.{func_or_class.__qualname__}"


_BUILT_IN_REGISTRY = {
    **{
        _name_of(selector): selector
        for selector in (
            eligible_roots,
            direct_parents,
            all_ancestors,
            eligible_children,
        )
    },
    **{
        _name_of(constraint.offenders): constraint
        for constraint in (PARENT_FOREIGN_KEY, UNIQUE_NAME)
    },
}


def _built_in(name: str) -> Any:
    if name not in _BUILT_IN_REGISTRY:
        raise ValueError(
            f"the run uses {name}, which has to be passed again to resume it"
        )
    return _BUILT_IN_REGISTRY[name]


def _deserialize_setting(setting: str, value: Any) -> Any:
    if setting == "steps":
        *selector_names, parents_by_table = value
        return Steps(
            *map(_built_in, selector_names),
            {table: _built_in(name) for table, name in parents_by_table.items()},
        )
    if setting == "constraints":
        return list(map(_built_in, value))
    return Lookback(**value) if setting == "lookback" else value
