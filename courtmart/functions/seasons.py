"""Season labels. The warehouse stores a season as ``2021_22``, which sorts correctly as text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

REGULAR = "Regular"
POST = "Post"

END_YEAR_PATTERN = r"\A(?!0000)[0-9]{4}\z"
YEAR_RANGE_PATTERN = r"\A[0-9]{4}_[0-9]{4}\z"


def season_from_end_year(text: Column) -> Column:
    """Convert an end year such as ``2000`` to ``1999_00``; return null for any other format."""
    first_year = F.lpad((text.try_cast("int") - 1).cast("string"), 4, "0")
    return F.when(
        text.rlike(END_YEAR_PATTERN),
        F.concat(first_year, F.lit("_"), text.substr(3, 2)),
    )


def season_from_range(text: Column) -> Column:
    """Convert a range such as ``2023_2024`` to ``2023_24``; return null for any other format."""
    return F.when(
        text.rlike(YEAR_RANGE_PATTERN), F.concat(text.substr(1, 5), text.substr(8, 2))
    )


def is_consecutive_range(text: Column) -> Column:
    """Check whether the text is two consecutive four-digit years, such as ``2023_2024``."""
    return text.rlike(YEAR_RANGE_PATTERN) & (
        text.substr(6, 4).try_cast("int") == start_year(text) + 1
    )


def start_year(season: Column) -> Column:
    """Extract the start year from a season label."""
    return season.substr(1, 4).try_cast("int")


def previous_season_label(season: str) -> str:
    """Return the label of the season before ``season``."""
    year = int(season[:4])
    return f"{year - 1:04d}_{year % 100:02d}"


def period_season(menu_text: Column) -> Column:
    """The season of a menu entry such as ``2021-22 Postseason``."""
    return F.translate(F.substring_index(menu_text, " ", 1), "-", "_")


def period_phase(menu_text: Column) -> Column:
    """The phase of a menu entry such as ``2021-22 Postseason``."""
    return F.when(menu_text.endswith("Postseason"), POST).otherwise(REGULAR)


def batch_label(menu_text: Column) -> Column:
    """``2021-22 Regular Season`` as ``Season_Regular_2021_22``, a name fit for a batch or table."""
    return F.translate(F.array_join(F.reverse(F.split(menu_text, " ")), "_"), "-", "_")
