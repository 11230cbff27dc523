"""Deployment settings and their JSON config file loader."""

import json
import os
from collections.abc import Mapping
from dataclasses import dataclass, field, is_dataclass, replace
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from string import Template
from types import NoneType, UnionType
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import SparkSession

from tillhouse.functions.times import DateRange
from tillhouse.quality.expectations import Expectations
from tillhouse.run import Run
from tillhouse.session import new_scratch_path
from tillhouse.sources.envelopes import Envelope
from tillhouse.sources.feeds import MAX_ATTEMPTS
from tillhouse.sources.jdbc import Database
from tillhouse.sources.landing import FileSpec
from tillhouse.sources.services import Service


@dataclass(frozen=True)
class Settings:
    """Job settings, defaulting to the retailer's 2025 year-end close. See the README for each."""

    # Output location and run timestamp. Without out_dir, each call gets a new scratch directory.
    out_dir: str | None = None
    run_at: datetime = datetime(2026, 1, 1)

    # Sources. Without a landing directory or services, jobs fall back to the recorded tables.
    landing_dir: str | None = None
    till_exports: tuple[FileSpec, ...] = (FileSpec("inbox", "*.*"),)
    price_lists: tuple[FileSpec, ...] = (
        FileSpec(
            "pricelists",
            "*.*",
            format="csv",
            options={"sep": ";", "encoding": "ISO-8859-1"},
        ),
    )
    archives: tuple[FileSpec, ...] = (FileSpec("archives", "*.zip", recursive=True),)
    services: tuple[Service, ...] = ()
    envelope: Envelope = Envelope()
    connector_types: tuple[str, ...] = ("api", "file", "archive")
    database: Database | None = None

    # Loading.
    source: str = "file_import"
    calendar: DateRange = DateRange(date(2023, 1, 1), date(2025, 12, 31))
    load_cutoffs: tuple[datetime, ...] = (datetime(2025, 1, 1),)
    delta_cutoffs: tuple[datetime, ...] = (
        datetime(2025, 7, 1),
        datetime(2025, 12, 31),
        datetime(2026, 1, 1),
    )
    expectations: Expectations = field(default_factory=Expectations)
    export_name: str = "shop"
    export_formats: tuple[str, ...] = ("csv", "json", "parquet")
    export_compression: str = "gzip"
    extra_tables: tuple[str, ...] = ("retired_table",)

    # Analysis.
    trade_since: date = date(2024, 1, 1)
    search_words: tuple[str, ...] = ("waterproof", "bamboo", "lantern")
    discount_rate: Decimal = Decimal("0.10")
    tax_rate: Decimal = Decimal("0.08")

    # Number of micro-batches for replaying stored tables. With 0, streams watch their directories.
    replay_batches: int = 3

    @property
    def as_of(self) -> date:
        """The reference date for reports."""
        return self.run_at.date()

    @property
    def trading_days(self) -> DateRange:
        """The valid range of sales dates. POS clocks sometimes report dates outside it."""
        return DateRange(self.trade_since, self.as_of - timedelta(days=1))

    @property
    def max_attempts(self) -> int:
        """The maximum attempts per API page. Recorded responses were fetched with the default."""
        return max(
            (service.retries + 1 for service in self.services), default=MAX_ATTEMPTS
        )

    def start_run(self, spark: SparkSession) -> Run:
        """Create a run from these settings."""
        return Run(
            spark, (self.out_dir or new_scratch_path(spark)).rstrip("/"), self.run_at
        )


DEFAULT_SETTINGS = Settings()


def _coerce_setting(target_type: type, value: object) -> object:
    """Convert a JSON value to the setting's annotated type."""
    if value is None or target_type is object:
        return value
    if isinstance(target_type, UnionType):
        target_type = next(arg for arg in get_args(target_type) if arg is not NoneType)
    if is_dataclass(target_type):
        hints = get_type_hints(target_type)
        if unknown := value.keys() - hints.keys():
            raise ValueError(
                f"Unknown settings for {target_type.__name__}: {sorted(unknown)}"
            )
        return target_type(
            **{name: _coerce_setting(hints[name], item) for name, item in value.items()}
        )
    if get_origin(target_type) is tuple:
        if not isinstance(value, list):
            raise ValueError(f"Expected a list, not {value!r}")
        return tuple(_coerce_setting(get_args(target_type)[0], item) for item in value)
    if get_origin(target_type) is Mapping:
        return {
            name: _coerce_setting(get_args(target_type)[1], item)
            for name, item in value.items()
        }
    if target_type is bool:
        return value is True
    text = Template(str(value)).substitute(os.environ)
    return (
        target_type.fromisoformat(text)
        if target_type in (date, datetime)
        else target_type(text)
    )


def load_settings(path: str, base: Settings = DEFAULT_SETTINGS) -> Settings:
    """Load overrides from a JSON file and apply them to ``base``.

    ``${NAME}`` in a value expands to that environment variable, to keep secrets out of the file.
    """
    overrides = json.loads(Path(path).read_text(encoding="utf-8"))
    parsed_settings = _coerce_setting(Settings, overrides)
    return replace(base, **{name: getattr(parsed_settings, name) for name in overrides})
