"""Table definitions: name, schema and partitioning."""

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True, eq=False)
class Table:
    """A table in one warehouse layer. ``columns`` maps names to Spark SQL types, in order."""

    layer: str
    name: str
    columns: Mapping[str, str]
    partition_by: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        # The layer and name are interpolated into paths and SQL statements.
        if not (self.layer.isidentifier() and self.name.isidentifier()):
            raise ValueError(f"{self} is not a valid table name.")

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    @property
    def data_columns(self) -> list[str]:
        """The non-partition columns, which are stored in the data files."""
        return [name for name in self.columns if name not in self.partition_by]

    def __str__(self) -> str:
        return f"{self.layer}.{self.name}"


def text_columns(*names: str) -> dict[str, str]:
    """Return string column definitions for the given names."""
    return dict.fromkeys(names, "string")
