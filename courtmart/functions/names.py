"""Player name parsing. Players have no id, so the name is the only join key across sources."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

GENERATION_SUFFIX = r" (?:jr|sr|ii|iii)\z"


def before_comma(text: Column) -> Column:
    """Extract the player from ``Ari Vale, PG``: untrimmed text up to the first comma, if any."""
    return F.substring_index(text, ",", 1)


def player_of(player_team: Column) -> Column:
    """Extract the player from ``Ari Vale ALM``: text before the last space, empty if no space."""
    last_word = F.substring_index(player_team, " ", -1)
    return player_team.substr(F.lit(1), F.length(player_team) - F.length(last_word) - 1)


def team_code_of(player_team: Column) -> Column:
    """Extract the team code from ``Ari Vale ALM/BRW``, using the first for a traded player."""
    return F.substring_index(F.substring_index(player_team, " ", -1), "/", 1)


def folded_name(name: Column) -> Column:
    """Lowercase a name and strip accents, periods, apostrophes, extra spaces and suffixes (``Jr``).

    Unicode decomposition needs a Python worker, so apply this to distinct names, not to every row.
    """
    normalised = F.regexp_replace(
        F.translate(_normalise_letters(name), ".'", ""), r"\s+", " "
    )
    return F.regexp_replace(F.trim(normalised), GENERATION_SUFFIX, "")


def _normalise_letters(name: Column) -> Column:
    def normalise_text(text: str) -> str:
        if not text.isascii():
            decomposed = unicodedata.normalize("NFKD", text)
            text = "".join(
                char for char in decomposed if unicodedata.category(char)[0] != "M"
            )
        return text.lower()

    def normalise_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and normalise_text(text) for text in texts.to_pylist()], pa.string()
        )

    return F.arrow_udf(normalise_batch, "string")(name)
