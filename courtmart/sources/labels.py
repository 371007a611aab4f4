"""Encode arbitrary string partition values (labels) as safe directory names.

Most values are used as is. If a value is too long or would not round-trip through Spark, its hash
is used as the directory name and the original text is stored in a data column.
"""

from courtmart.sources.tables import Table

DIGEST_PREFIX = "~"
# Escaping can triple a value's length, and file systems allow 255 bytes including the column name.
MAX_LABEL_BYTES = 72


def string_partition_columns(table: Table) -> list[str]:
    """Return the names of the string-typed partition columns."""
    return [name for name in table.partition_by if table.columns[name] == "string"]


def stored_schema(table: Table) -> str:
    """Return the table's DDL schema plus the columns holding the original text of hashed values."""
    return ", ".join(
        [
            table.schema,
            *(f"`_text_{name}` string" for name in string_partition_columns(table)),
        ]
    )


def folder_label_sql(name: str) -> str:
    """Return a SQL expression that encodes a column's value for use in a directory name."""
    digest = f"concat('{DIGEST_PREFIX}', sha2(`{name}`, 256))"
    return f"if({_is_unsafe_sql(name)}, {digest}, `{name}`) AS `{name}`"


def to_stored_sql(table: Table) -> list[str]:
    """Return SQL expressions that map the declared columns to the stored ones, in storage order."""
    string_cols = string_partition_columns(table)
    return [
        *(f"`{name}`" for name in table.data_columns),
        *(
            f"if({_is_unsafe_sql(name)}, `{name}`, NULL) AS `_text_{name}`"
            for name in string_cols
        ),
        *(
            folder_label_sql(name) if name in string_cols else f"`{name}`"
            for name in table.partition_by
        ),
    ]


def from_stored_sql(table: Table, digested: bool) -> list[str]:
    """Return SQL that restores the declared columns. Partition pruning needs ``digested=False``."""

    def decode_value_sql(name: str) -> str:
        # Partition values are never null, but Spark reads an empty string back as null.
        return f"coalesce({f'`_text_{name}`, ' * digested}`{name}`, '') AS `{name}`"

    return [
        (
            decode_value_sql(name)
            if name in string_partition_columns(table)
            else f"`{name}`"
        )
        for name in table.columns
    ]


def is_digested_sql(table: Table) -> str:
    """Return a SQL predicate matching stored rows that have a hashed partition value."""
    predicates = (
        f"startswith(`{name}`, '{DIGEST_PREFIX}')"
        for name in string_partition_columns(table)
    )
    return f"({' OR '.join(predicates)}) IS TRUE"


def _is_unsafe_sql(name: str) -> str:
    return (
        f"octet_length(`{name}`) > {MAX_LABEL_BYTES} OR `{name}` = '__HIVE_DEFAULT_PARTITION__'"
        f" OR startswith(`{name}`, '{DIGEST_PREFIX}') OR contains(`{name}`, char(0))"
    )
