"""Page layouts for each source site. To support a new site, add a ``Layout``.

The functions here take the ``markup.table_parts`` struct and build native array expressions.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtmart import schemas
from courtmart.functions.seasons import period_phase, period_season
from courtmart.functions.values import empty_as_null, trim_white_space
from courtmart.sources.tables import Table

# Expected column headers for each site, and the CSS classes that identify a stat row.
AWARDS_HEADER = ("AWARD", "RECIPIENT", "STATS")
SALARIES_HEADER = ("RK", "NAME", "TEAM", "SALARY")
INJURIES_HEADER = ("PLAYER", "TEAM", "INJURED ON", "RETURNED", "DAYS MISSED")
STATS_HEADER = tuple(
    "RK Name POS GP MIN PTS FGM FGA FG% 3PM 3PA 3P% FTM FTA FT% REB AST STL BLK TO DD2 TD3".split()
)
STATS_ROW_CLASSES = ("Table__TR", "Table__TR--sm")
PAYROLL_BLANK_HEADING = "Rank"
PAYROLL_MIN_WIDTH = 4

Expression = Callable[[Column], Column]


@dataclass(frozen=True)
class Layout:
    """Rules for parsing one site's pages into rows of its raw table.

    ``header`` and ``records`` parse a page into an array of headings and an array of cell arrays.
    A page is valid if its header passes ``accepts``; a record is valid if its length matches the
    header's. ``labels`` derives partition values from the menu entry that linked to the page,
    ``repeats_header`` detects header rows repeated among the records, and ``stored`` normalizes a
    cell value for storage.
    """

    site: str
    table: Table
    header: Expression
    accepts: Expression
    records: Expression
    labels: Mapping[str, Expression]
    repeats_header: Expression = lambda cells: F.lit(False)
    stored: Expression = lambda text: text

    @property
    def fields(self) -> list[str]:
        """The table columns populated from a record's cells, in order."""
        return [
            name
            for name in self.table.data_columns
            if name not in schemas.SOURCE_POSITION
        ]


def _header_equals(expected: Sequence[str]) -> Expression:
    return lambda header: header == F.lit(list(expected))


def _replace_with_underscore(separator: str) -> Expression:
    return lambda menu_text: F.translate(menu_text, separator, "_")


def _headings(page: Column) -> Column:
    return page["headings"]


def _row_cells(page: Column, row: Column, parse_cell: Expression) -> Column:
    return F.transform(
        row["cells"], lambda cell_idx: parse_cell(F.get(page["cells"], cell_idx))
    )


def _chunk_cells(page: Column, width: int, skip: int = 0) -> Column:
    """Split the cell texts after the first ``skip`` into records; the last may be incomplete."""
    cells = page["cells"]
    starts = F.when(
        F.size(cells) > skip, F.sequence(F.lit(skip + 1), F.size(cells), F.lit(width))
    )
    return F.transform(starts, lambda start: F.slice(cells, start, width)["text"])


def _awards_header(page: Column) -> Column:
    """Extract the header from the cells that follow the table's title cell."""
    return F.slice(page["cells"], 2, len(AWARDS_HEADER))["text"]


def _salaries_header(page: Column) -> Column:
    return F.array_distinct(
        F.filter(page["cells"], lambda cell: cell["has_width"])["text"]
    )


def _injury_records(page: Column) -> Column:
    """Extract injury records, preferring each cell's first span (the unabbreviated value)."""

    def get_full_text(cell: Column) -> Column:
        return F.coalesce(cell["span"], cell["text"])

    rows = F.filter(page["rows"], lambda row: F.size(row["cells"]) > 0)
    return F.transform(rows, lambda row: _row_cells(page, row, get_full_text))


def _stat_records(page: Column) -> Column:
    """Extract stat records by zipping the page's two tables: player names, then metrics."""

    def is_stat_row(row: Column) -> Column:
        return (
            F.size(F.array_except(F.lit(list(STATS_ROW_CLASSES)), row["classes"])) == 0
        )

    def get_text(cell: Column) -> Column:
        return F.coalesce(
            F.concat(cell["link"], F.lit(" "), cell["span"]), cell["text"]
        )

    def concat_rows(name_row: Column, metric_row: Column) -> Column:
        return F.concat(
            _row_cells(page, name_row, get_text), _row_cells(page, metric_row, get_text)
        )

    rows = F.filter(page["rows"], is_stat_row)
    half = F.shiftright(F.size(rows), 1)
    return F.zip_with(
        F.slice(rows, 1, half), F.slice(rows, half + 1, half), concat_rows
    )


def _trimmed_rows(page: Column, section: str) -> Column:
    rows = F.filter(page["rows"], lambda row: row["section"] == section)
    return F.transform(
        rows,
        lambda row: _row_cells(page, row, lambda cell: trim_white_space(cell["text"])),
    )


def _payroll_header(page: Column) -> Column:
    return F.transform(
        F.flatten(_trimmed_rows(page, "thead")),
        lambda text: F.coalesce(empty_as_null(text), F.lit(PAYROLL_BLANK_HEADING)),
    )


def _payroll_records(page: Column) -> Column:
    return F.transform(
        _trimmed_rows(page, "tbody"), lambda cells: F.array_remove(cells, "")
    )


AWARDS = Layout(
    site="awards",
    table=schemas.AWARDS,
    header=_awards_header,
    accepts=_header_equals(AWARDS_HEADER),
    records=lambda page: _chunk_cells(
        page, len(AWARDS_HEADER), skip=1 + len(AWARDS_HEADER)
    ),
    labels={"season": lambda menu_text: menu_text},
    stored=empty_as_null,
)
SALARIES = Layout(
    site="salaries",
    table=schemas.SALARIES,
    header=_salaries_header,
    accepts=_header_equals(SALARIES_HEADER),
    records=lambda page: _chunk_cells(page, len(SALARIES_HEADER)),
    labels={"season": _replace_with_underscore("-")},
    repeats_header=lambda cells: F.get(cells, 1) == SALARIES_HEADER[1],
)
INJURIES = Layout(
    site="injuries",
    table=schemas.INJURIES,
    header=_headings,
    accepts=_header_equals(INJURIES_HEADER),
    records=_injury_records,
    labels={"injury": _replace_with_underscore(" ")},
    repeats_header=lambda cells: F.get(cells, 0) == INJURIES_HEADER[0],
)
STATS = Layout(
    site="stats",
    table=schemas.PLAYER_STATS,
    header=_headings,
    accepts=_header_equals(STATS_HEADER),
    records=_stat_records,
    labels={"season": period_season, "season_phase": period_phase},
)
PAYROLL = Layout(
    site="payroll",
    table=schemas.PAYROLL,
    header=_payroll_header,
    accepts=lambda header: F.size(header) >= PAYROLL_MIN_WIDTH,
    records=_payroll_records,
    labels={"season": _replace_with_underscore("/")},
)
LAYOUTS = (AWARDS, SALARIES, INJURIES, STATS, PAYROLL)
