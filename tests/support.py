"""Helpers for building test inputs and comparing results with their SQL definitions."""

import json
import math
import os
import random
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from courtmart import schemas
from courtmart.sources.tables import Table
from courtmart.sources.warehouse import Warehouse

INPUT_TABLES = (
    *schemas.RAW_TABLES,
    schemas.CSV_FILES,
    schemas.INDEX_PAGES,
    schemas.PAGE_FETCHES,
    schemas.STAT_RELOADS,
    schemas.APP_LOGS,
    schemas.LOG_DELIVERIES,
    schemas.USER_EVENTS,
)
CRAWL_START = datetime(2025, 7, 1, tzinfo=UTC)

# Synthetic edge-case values, grouped by the column they are injected into.
EDGE_CASE_NAMES = ["Hot Name", "Hot Name", "", " ", "Zoë \U0001d538", "Zoë Ａ"]
EDGE_CASE_NUMBERS = [
    None,
    "",
    "-3.5",
    " 7 ",
    "1e3",
    "NaN",
    "+4",
    "5.",
    "0",
    "999999999.999999",
    "8\n",
]
EDGE_CASE_DATES = [
    None,
    "31 June 2020",
    "5 MARCH 2021",
    "05 may 2019",
    "5 Mar 2021",
    "1 January 1999",
]
EDGE_CASE_VALUES = {
    "player_team": [
        None,
        "TMA",
        *(f"{name} TMA" for name in EDGE_CASE_NAMES),
        "Hot Name ALM/BRW",
    ],
    "player_pos": [*(f"{name}, PG" for name in EDGE_CASE_NAMES), "Hot Name"],
    "recipient": [None, *EDGE_CASE_NAMES],
    "player": EDGE_CASE_NAMES,
    "award": [None, "", "MVP"],
    "team": [None, "", "All", "Unknown"],
    "salary": [
        None,
        "$0",
        "-$5",
        "$1,000.50",
        "$9,999,999,999.5",
        "$9,999,999,999",
        " $7 ",
    ],
    "season": ["", "All", "20/21 é", "2021_2023", "2031", "2030_2031", "2030_31"],
    "season_phase": ["", "Warm-up"],
    "injury": ["", "50% tear = ö", "007"],
    "days_missed": [None, "-4", "0", "999999999", "3.5"],
    "log_level": [None, "", "INFO", "é" * 300, "__HIVE_DEFAULT_PARTITION__"],
    "message": [None, ""],
    "call_stack": [None, [], [None]],
    "event_id": [None, ""],
    "menu_text": ["", "Ä/b-c d", "long" * 80],
    "envelope": [
        None,
        "",
        "[]",
        '{"solution": {"response": 5}}',
        '{"solution": {"response": ""}}',
    ],
    **dict.fromkeys(("gp", "mins", "pts", "reb", "ast"), EDGE_CASE_NUMBERS),
    **dict.fromkeys(("injured_on", "returned"), EDGE_CASE_DATES),
    **dict.fromkeys(schemas.SEASON_BOUNDS, ("TBD", "01-01-2018", "31-12-2022")),
}


def sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.001``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def copy_with_edge_cases(
    source_dir: str, target_dir: Path, fraction: float = 0.04
) -> str:
    """Copy the input tables in random row order, injecting edge cases into a fraction of cells."""
    rng = random.Random(7)
    for table in INPUT_TABLES:
        source_table = pq.read_table(f"{source_dir}/{table.name}.parquet")
        records = source_table.to_pylist()
        rng.shuffle(records)
        columns = [name for name in table.columns if name in EDGE_CASE_VALUES]
        if table is schemas.SEASONS:
            columns.remove("season")
        for record in records:
            # Seed by page_id so that duplicate fetches remain duplicates.
            record_rng = (
                random.Random(record["page_id"])
                if table is schemas.PAGE_FETCHES
                else rng
            )
            for column in columns:
                if record_rng.random() < fraction:
                    record[column] = record_rng.choice(EDGE_CASE_VALUES[column])
        modified_table = pa.Table.from_pylist(records, source_table.schema)
        pq.write_table(modified_table, target_dir / f"{table.name}.parquet")
    return str(target_dir)


def frame(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_table_df(
    spark: SparkSession, table: Table, records: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with the table's schema from partial records.

    ``page_id`` defaults to 1, ``row_idx`` to the record's position and other columns to null.
    """
    indexed_records = (
        {"page_id": 1, "row_idx": index, **record}
        for index, record in enumerate(records)
    )
    return frame(
        spark,
        table.schema,
        (tuple(map(record.get, table.columns)) for record in indexed_records),
    )


def make_fetch(page_id: int, site: str, html: str | None, **overrides) -> dict:
    """Build a synthetic fetch record, marked as failed if ``html`` is None or empty."""
    body = (
        {"status": "ok", "solution": {"response": html}}
        if html
        else {"status": "error"}
    )
    return {
        "page_id": page_id,
        "site": site,
        "crawl_date": date(2025, 7, overrides.pop("day", 1)),
        "fetched_at": CRAWL_START + timedelta(seconds=overrides.pop("second", page_id)),
        "url": f"https://example.com/{page_id}",
        "menu_text": "2021-2022",
        "envelope": json.dumps(body),
        **overrides,
    }


def html_row(*cells: str, tag: str = "td", attributes: str = "") -> str:
    """Render the cells as an HTML table row."""
    return f"<tr {attributes}>{''.join(f'<{tag}>{cell}</{tag.split()[0]}>' for cell in cells)}</tr>"


def salary_page(*players: str) -> str:
    """Render an HTML salary table with one row per player."""
    header = html_row("RK", "NAME", "TEAM", "SALARY", tag="td width=5")
    rows = "".join(html_row("1", name, "Owls", "$5") for name in players)
    return f"<table>{header}{rows}</table>"


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse under a new prefix to simulate a process with an empty catalog."""
    return Warehouse(warehouse.spark, warehouse.location, f"{warehouse.prefix}again_")


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet file in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns and rows match the SQL result, in any row order and within float tolerance."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _sort_key(value):
    if isinstance(value, (tuple, list)):
        return (True, [_sort_key(item) for item in value])
    return (
        value is not None,
        float(f"{value:.9g}") if isinstance(value, float) else value,
    )


def _values_match(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-11, abs_tol=1e-11)
    return ours == theirs
