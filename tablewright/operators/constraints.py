"""Key and type constraints. Parquet does not enforce them, so they are passed to the operators as metadata."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from enum import Enum
from graphlib import CycleError, TopologicalSorter


class OnDelete(Enum):
    SET_NULL = "set null"
    CASCADE = "cascade"


@dataclass(frozen=True)
class ForeignKey:
    """``table.column`` names a row of ``parent`` by that table's single-column primary key."""

    table: str
    column: str
    parent: str
    on_delete: OnDelete


@dataclass(frozen=True)
class Constraints:
    """The key constraints and table schemas of a database.

    ``schemas`` holds each table's storage schema. ``declared_types`` holds the narrower logical types
    of some columns, which are recorded and can be audited but are not enforced.
    """

    primary_keys: Mapping[str, tuple[str, ...]]
    foreign_keys: tuple[ForeignKey, ...] = ()
    declared_types: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    schemas: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        for fk in self.foreign_keys:
            if len(self.primary_keys.get(fk.parent, ())) != 1:
                raise ValueError(
                    f"{fk.table}.{fk.column} needs a single-column primary key in {fk.parent}"
                )

    def with_foreign_key(self, foreign_key: ForeignKey) -> "Constraints":
        """Return a copy of these constraints with a foreign key added to an existing table."""
        return replace(self, foreign_keys=(*self.foreign_keys, foreign_key))

    def keys_of(
        self, table: str, on_delete: OnDelete | None = None
    ) -> list[ForeignKey]:
        """Return the foreign keys of ``table``, optionally filtered by ``on_delete`` action."""
        return [
            fk
            for fk in self.foreign_keys
            if fk.table == table and on_delete in (None, fk.on_delete)
        ]

    def cascade_levels(self, tables: list[str]) -> list[tuple[str, ...]]:
        """Topologically sort ``tables`` into levels, placing each table after those whose deletes cascade to it."""
        parents = {
            table: [
                fk.parent
                for fk in self.keys_of(table, OnDelete.CASCADE)
                if fk.parent in tables
            ]
            for table in tables
        }
        sorter = TopologicalSorter(parents)
        try:
            sorter.prepare()
        except CycleError as error:
            raise ValueError(f"cascading keys form a cycle: {error.args[1]}") from None
        levels = []
        while sorter.is_active():
            levels.append(sorter.get_ready())
            sorter.done(*levels[-1])
        return levels
