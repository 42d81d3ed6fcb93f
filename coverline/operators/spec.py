"""The table specification shared by validation, merging and storage."""

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, primary key, constraints and merge rules.

    On upsert, the latest row for a key overwrites every column, with two exceptions.
    A ``keep_present`` column is nullable and keeps its latest non-missing value.
    A ``keep_first`` column keeps its earliest value.

    A ``cut_to_int`` column is a decimal that must fit a 32-bit integer when truncated towards zero.
    """

    name: str
    types: Mapping[str, str]
    key: tuple[str, ...]
    max_chars: Mapping[str, int] = field(default_factory=dict)
    cut_to_int: tuple[str, ...] = ()
    keep_present: tuple[str, ...] = ()
    keep_first: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        referenced = {
            *self.max_chars,
            *self.key,
            *self.cut_to_int,
            *self.keep_present,
            *self.keep_first,
        }
        if unknown := referenced - set(self.types):
            raise ValueError(f"{self.name} has no columns {sorted(unknown)}.")

    @property
    def columns(self) -> list[str]:
        """All column names, in order."""
        return list(self.types)

    @property
    def ddl(self) -> str:
        """The schema as Spark DDL."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.types.items())

    @property
    def required(self) -> list[str]:
        """The columns that must be non-null in a valid row."""
        return [name for name in self.types if name not in self.keep_present]

    @property
    def overwritten(self) -> list[str]:
        """The columns that are overwritten together by the latest row for a key."""
        excluded = {*self.key, *self.keep_present, *self.keep_first}
        return [name for name in self.types if name not in excluded]
