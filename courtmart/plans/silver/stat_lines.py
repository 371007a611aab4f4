"""Parse raw stat lines into player, team code and numeric measures."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtmart import schemas
from courtmart.functions.names import player_of, team_code_of
from courtmart.functions.values import read_number, read_whole_number
from courtmart.operators.joins import lookup_join
from courtmart.sources.inputs import read_input

COUNT_COLUMNS = [
    "rk",
    *(name for name, dtype in schemas.MEASURES.items() if dtype == "int"),
]
RATE_COLUMNS = [name for name in schemas.MEASURES if name not in COUNT_COLUMNS]

# Plain cells are empty or recoverable from their digits alone: integer counts, one-decimal rates.
_PLAIN_CELL_PATTERNS = {"counts": "[0-9]{0,9}+", "rates": r"(?:[0-9]{1,9}+\.[0-9])?+"}
_PLAIN_LINE_PATTERN = rf"\A(?:{_PLAIN_CELL_PATTERNS['counts']}A){{{len(COUNT_COLUMNS)}}}(?:{_PLAIN_CELL_PATTERNS['rates']}A){{{len(RATE_COLUMNS)}}}\z"


def parse_stat_lines(stats: DataFrame) -> DataFrame:
    """Split ``player_team`` and parse the measures of every raw line, keeping duplicates."""

    def parse_column(name: str) -> Column:
        return (read_whole_number if name in COUNT_COLUMNS else read_number)(
            F.col(name)
        ).alias(name)

    return stats.select(
        *schemas.SOURCE_POSITION,
        parse_column("rk"),
        *_player_and_team_code(),
        "pos",
        *map(parse_column, schemas.MEASURES),
        *schemas.PERIOD,
    )


def pack_cells(stats: DataFrame) -> DataFrame:
    """Split ``player_team`` and pack the raw numeric cells into ``counts`` and ``rates`` arrays.

    Use this in jobs that need every cell: a shuffle copies an array in one piece and one small loop
    parses it, whereas twenty separate columns would each need their own generated code.
    """
    arrays = [
        F.array(*COUNT_COLUMNS).alias("counts"),
        F.array(*RATE_COLUMNS).alias("rates"),
    ]
    return stats.select(
        *schemas.SOURCE_POSITION,
        *_player_and_team_code(),
        "pos",
        *arrays,
        *schemas.PERIOD,
    )


def parse_cells(packed: DataFrame) -> DataFrame:
    """Parse the packed strings as numbers. Unparseable values become null."""
    counts = F.transform("counts", read_whole_number)
    rates = F.transform("rates", read_number)
    return packed.withColumns({"counts": counts, "rates": rates})


def compress_cells(packed: DataFrame) -> DataFrame:
    """Compress the packed strings to reduce shuffle size. Distinct lines remain distinct.

    Plain cells are encoded in the binary ``digits`` column at one nibble per digit, each terminated
    by hex ``A``. Any other cell is encoded as the escape marker ``E`` and stays in its array. Both
    arrays are null for lines with no escaped cells.
    """

    def is_plain(array_col: str, cell: Column) -> Column:
        return cell.rlike(rf"\A{_PLAIN_CELL_PATTERNS[array_col]}\z")

    def escape_cells(array_col: str) -> Column:
        return F.transform(
            array_col,
            lambda cell: F.when(is_plain(array_col, cell), cell).otherwise("E"),
        )

    def nullify_plain_cells(array_col: str) -> Column:
        return F.transform(
            array_col, lambda cell: F.when(~is_plain(array_col, cell), cell)
        )

    def concat_cells(*arrays: Column | str) -> Column:
        return F.concat_ws(
            "A", *(F.array_join(cells, "A", "E") for cells in arrays), F.lit("")
        )

    needs_escaping = F.col("_has_others")
    encoded_text = F.when(
        needs_escaping, concat_cells(*map(escape_cells, _PLAIN_CELL_PATTERNS))
    ).otherwise(F.col("_text"))
    # The "F" prefix separates real leading zeros from the zero that pads odd-length input to unhex.
    digits = F.unhex(F.concat(F.lit("F"), F.replace(encoded_text, F.lit("."))))
    return (
        packed.withColumn("_text", concat_cells(*_PLAIN_CELL_PATTERNS))
        .withColumn("_has_others", ~F.col("_text").rlike(_PLAIN_LINE_PATTERN))
        .withColumn("digits", digits)
        .withColumns(
            {
                name: F.when(needs_escaping, nullify_plain_cells(name))
                for name in _PLAIN_CELL_PATTERNS
            }
        )
        .drop("_text", "_has_others")
    )


def parse_compressed_cells(compressed: DataFrame) -> DataFrame:
    """Decode the output of ``compress_cells`` into the same numeric arrays as ``parse_cells``."""

    def parse_count(cell: Column, index: Column) -> Column:
        escaped_value = read_whole_number(F.get("counts", index))
        return F.when(cell == "E", escaped_value).when(cell != "", cell.cast("int"))

    def parse_rate(cell: Column, index: Column) -> Column:
        escaped_value = read_number(F.get("rates", index))
        return F.when(cell == "E", escaped_value).when(
            cell != "", cell.cast("long") / 10
        )

    counts = F.transform(F.slice("_cells", 1, len(COUNT_COLUMNS)), parse_count)
    rates = F.transform(
        F.slice("_cells", len(COUNT_COLUMNS) + 1, len(RATE_COLUMNS)), parse_rate
    )
    return (
        compressed.withColumn(
            "_cells", F.split(F.substring_index(F.hex("digits"), "F", -1), "A")
        )
        .withColumns({"counts": counts, "rates": rates})
        .drop("digits", "_cells")
    )


def unpack_cells(packed: DataFrame) -> DataFrame:
    """Expand the ``counts`` and ``rates`` arrays back into individual columns."""
    counts = (f"counts[{index}] AS {name}" for index, name in enumerate(COUNT_COLUMNS))
    rates = (f"rates[{index}] AS {name}" for index, name in enumerate(RATE_COLUMNS))
    return packed.selectExpr("* EXCEPT (counts, rates)", *counts, *rates)


def distinct_lines(stats: DataFrame) -> DataFrame:
    """Parse the stat lines, drop the source position columns and deduplicate."""
    return unpack_cells(
        parse_cells(pack_cells(stats)).drop(*schemas.SOURCE_POSITION).distinct()
    )


def lines_with_player(stats: DataFrame) -> DataFrame:
    """Return the parsed stat lines that have a non-empty player name."""
    return parse_stat_lines(stats).filter(F.col("player") != "")


def with_team_name(lines: DataFrame, teams: DataFrame) -> DataFrame:
    """Add ``team_name`` to parsed stat lines, dropping those with no match in ``teams``."""
    return lookup_join(
        lines, teams.withColumnRenamed("abbreviation", "team_code"), ["team_code"]
    )


def stats_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the stat lines in ``data_dir``."""
    return parse_stat_lines(read_input(spark, data_dir, schemas.PLAYER_STATS))


def _player_and_team_code() -> list[Column]:
    player_team = F.col("player_team")
    return [
        player_of(player_team).alias("player"),
        team_code_of(player_team).alias("team_code"),
    ]
