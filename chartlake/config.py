"""Lakehouse configuration: the packaged ``defaults.json`` merged with a user's JSON overrides."""

import json
import re
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from importlib.resources import files
from pathlib import Path
from typing import Any

from chartlake.schemas import RESOURCE_TYPES, Columns


def _validate_identifiers(*names: str) -> None:
    """Require plain identifiers, since configured names are interpolated into SQL."""
    for name in names:
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
            raise ValueError(f"{name!r} is not a plain SQL identifier")


@dataclass(frozen=True)
class Paging:
    """Pagination limits: entries per page and maximum pages per fetch."""

    page_size: int
    max_pages: int

    def __post_init__(self) -> None:
        if self.page_size < 1 or self.max_pages < 1:
            raise ValueError("page_size and max_pages must be positive")


@dataclass(frozen=True)
class Paths:
    """Storage location of each layer: an absolute path, a URI or a path relative to the root."""

    raw: str
    bronze: str
    silver: str
    gold: str
    checkpoints: str


@dataclass(frozen=True)
class TrackingColumns:
    """Names of the four SCD Type 2 metadata columns of a versioned table."""

    record_hash: str = "record_hash"
    is_current: str = "is_current"
    valid_from: str = "valid_from"
    valid_to: str = "valid_to"

    @property
    def types(self) -> Columns:
        return dict(
            zip(astuple(self), ("string", "boolean", "date", "date"), strict=True)
        )


@dataclass(frozen=True)
class SilverSpec:
    """A silver table's business keys and the tracked columns whose changes create a new version.

    ``exact_compare`` compares the tracked columns individually instead of by hash.
    With ``versioned`` off, records are overwritten in place without history (SCD Type 1). With
    ``allow_backdating``, a merge that closes a version before its start is logged, not rejected.
    """

    keys: tuple[str, ...]
    tracked: tuple[str, ...] = ()
    versioned: bool = True
    exact_compare: bool = False
    allow_backdating: bool = False
    columns: TrackingColumns = TrackingColumns()

    def __post_init__(self) -> None:
        if not self.keys:
            raise ValueError("a silver table needs at least one key column")
        if self.versioned and not self.tracked:
            raise ValueError("a versioned table needs at least one tracked column")
        _validate_identifiers(*self.keys, *self.tracked, *astuple(self.columns))

    @property
    def has_key(self) -> str:
        """SQL predicate for rows whose key columns are all non-null."""
        return " AND ".join(f"{key} IS NOT NULL" for key in self.keys)


@dataclass(frozen=True)
class Config:
    """Lakehouse settings. Without a ``schema``, tables are stored but not added to the catalog."""

    root: str | None
    paths: Paths
    schema: str | None
    run_log_table: str
    log_level: str
    resources: tuple[str, ...]
    paging: Paging
    incremental_days: int
    keep_zero_quantities: bool
    keep_decimal_digits: bool
    silver: dict[str, SilverSpec]

    def __post_init__(self) -> None:
        if not self.resources or not set(self.resources) <= set(RESOURCE_TYPES):
            raise ValueError(
                f"resources must be some of {RESOURCE_TYPES}, not {self.resources}"
            )
        _validate_identifiers(self.run_log_table, *self.silver)
        if self.schema is not None:
            _validate_identifiers(*self.schema.split("."))


def load_config(path: str | Path | None = None, **overrides: Any) -> Config:
    """Merge the defaults, the JSON file at ``path`` and ``overrides``, in increasing precedence."""
    settings = json.loads(
        files("chartlake").joinpath("defaults.json").read_text("utf-8")
    )
    if path is not None:
        settings = _merge_config(settings, json.loads(Path(path).read_text("utf-8")))
    settings = _merge_config(settings, overrides)
    settings.update(
        resources=tuple(dict.fromkeys(settings["resources"])),
        paging=Paging(**settings["paging"]),
        paths=Paths(**settings["paths"]),
        silver={
            name: _build_silver_spec(**spec)
            for name, spec in settings["silver"].items()
        },
    )
    return Config(**settings)


def _build_silver_spec(
    keys: Sequence[str],
    tracked: Sequence[str] = (),
    columns: dict | None = None,
    **flags: bool,
) -> SilverSpec:
    tracking_columns = TrackingColumns(**(columns or {}))
    return SilverSpec(tuple(keys), tuple(tracked), columns=tracking_columns, **flags)


def _merge_config(base: dict, overrides: dict) -> dict:
    merged = dict(base)
    for key, value in overrides.items():
        is_nested = isinstance(value, dict) and isinstance(base.get(key), dict)
        merged[key] = _merge_config(base[key], value) if is_nested else value
    return merged
