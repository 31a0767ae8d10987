"""Data quality rules for raw tables. `rules.toml` holds the defaults and documents the format."""

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from importlib import resources
from pathlib import Path

from cartilha.sources.schemas import RAW_SCHEMAS, column_names


@dataclass(frozen=True)
class QualityRule:
    """The data quality tests configured for one raw table."""

    table: str
    unique: Sequence[str] = ()
    not_null: Sequence[str] = ()
    in_directory: str | None = None
    expected_rows: Mapping[str, int] = field(default_factory=dict)
    profiled: bool = False
    integers: Sequence[str] = ()
    numbers: Sequence[str] = ()

    def __post_init__(self) -> None:
        if self.table not in RAW_SCHEMAS:
            raise ValueError(f"{self.table} is not a raw table")
        columns = {
            *self.unique,
            *self.not_null,
            *self.integers,
            *self.numbers,
            self.in_directory,
        }
        if unknown_columns := columns - {None, *column_names(RAW_SCHEMAS[self.table])}:
            raise ValueError(
                f"{self.table} has no column {', '.join(sorted(unknown_columns))}"
            )

    @property
    def has_years(self) -> bool:
        return "ano" in column_names(RAW_SCHEMAS[self.table])


def load_rules_for_tests(*tests: str, path: str | None = None) -> list[QualityRule]:
    """Load the rules that declare any of `tests` from the given TOML file or the defaults."""
    rules_file = Path(path) if path else resources.files(__package__) / "rules.toml"
    config = tomllib.loads(rules_file.read_text(encoding="utf-8"))
    rules = [QualityRule(table, **settings) for table, settings in config.items()]
    matching_rules = [
        rule for rule in rules if any(getattr(rule, test) for test in tests)
    ]
    if not matching_rules:
        raise ValueError(f"no table in {rules_file} has {' or '.join(tests)}")
    return matching_rules
