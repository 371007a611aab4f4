"""Player scoring adjusted for team and season effects.

Each observation is modelled as the global mean plus a player effect plus a roster (team-season)
effect, with a ridge penalty on all effects. Given the roster effects, a player's effect is a
shrunken mean. Substituting it leaves a linear system in the roster effects alone, which the
conjugate gradient method solves in about ten iterations. All effects stay in DataFrames, and a
player has at most one observation per roster, regardless of how many stat lines they have.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtmart import schemas
from courtmart.functions.seasons import REGULAR
from courtmart.operators.joins import lookup_join
from courtmart.plans.silver.stat_lines import lines_with_player, with_team_name
from courtmart.sources.inputs import read_inputs
from courtmart.storage import LoopState, cached_by, write_scratch_table

ROSTER_KEY = ["team_code", "season"]


def adjusted_points(
    stats: DataFrame, teams: DataFrame, penalty: float = 5.0, tolerance: float = 1e-5
) -> DataFrame:
    """Return each player's observation count, raw mean points and adjusted points.

    Adjusted points are the global mean plus the player effect. The error in each effect is at most
    ``tolerance`` times the mean absolute observation.
    """
    observations = write_scratch_table(
        with_team_name(lines_with_player(stats), teams)
        .filter(F.col("season_phase") == REGULAR)
        .groupBy("player", *ROSTER_KEY)
        .agg(F.avg("pts").alias("points"))
        .dropna()
    )
    mean, scale = (
        observations.agg(F.avg("points"), F.avg(F.abs("points"))).fillna(0).first()
    )
    centred = observations.withColumn("excess", F.col("points") - mean)
    with cached_by(centred, "player") as by_player:
        roster_effects = _solve_roster_effects(by_player, penalty, tolerance * scale)
    player_effect = F.sum(F.col("excess") - F.col("effect")) / (F.count("*") + penalty)
    return (
        lookup_join(centred, roster_effects, ROSTER_KEY)
        .groupBy("player")
        .agg(
            F.count("*").alias("observations"),
            F.avg("points").alias("raw_points"),
            (mean + player_effect).alias("adjusted_points"),
        )
    )


def adjusted_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's regular-season scoring, adjusted for team and season effects."""
    return adjusted_points(
        *read_inputs(spark, data_dir, schemas.PLAYER_STATS, schemas.TEAMS)
    )


def _solve_roster_effects(
    observations: DataFrame, penalty: float, max_error: float
) -> DataFrame:
    """Solve for each roster's ``effect`` using the preconditioned conjugate gradient method.

    A roster's ``weight`` is its row sum in the system matrix. All off-diagonal entries are
    negative, so the largest residual-to-weight ratio bounds the error of every effect.
    """
    player_window = Window.partitionBy("player")

    def subtract_player_effect(value: Column) -> Column:
        """Subtract the player's ridge-shrunken mean from ``value``."""
        return value - F.sum(value).over(player_window) / (
            F.count("*").over(player_window) + penalty
        )

    residual, weight, direction, matvec = map(
        F.col, ("residual", "weight", "direction", "image")
    )
    loop_state = LoopState()
    state = loop_state.store(
        observations.withColumn("residual", subtract_player_effect(F.col("excess")))
        .withColumn("weight", subtract_player_effect(F.lit(1)))
        .groupBy(*ROSTER_KEY)
        .agg(
            F.sum(residual).alias("residual"), (F.sum(weight) + penalty).alias("weight")
        )
    ).withColumns({"effect": F.lit(0.0), "direction": residual / weight})

    while True:
        # Multiply the system matrix by the search direction in one pass over the observations.
        state = loop_state.store(
            lookup_join(observations, state, ROSTER_KEY)
            .withColumn("image", subtract_player_effect(direction))
            .groupBy(*state.columns)
            .agg((F.sum(matvec) + penalty * direction).alias("image"))
        )
        error, residual_norm, cross_term, matvec_norm, curvature = state.agg(
            F.max(F.abs(residual) / weight),
            F.sum(residual * residual / weight),
            F.sum(residual * matvec / weight),
            F.sum(matvec * matvec / weight),
            F.sum(direction * matvec),
        ).first()
        if error is None or error <= max_error:
            return state.select(*ROSTER_KEY, "effect")

        step_size = residual_norm / curvature
        next_norm = (
            residual_norm - 2 * step_size * cross_term + step_size**2 * matvec_norm
        )
        next_residual = residual - step_size * matvec
        state = state.select(
            *ROSTER_KEY,
            weight,
            next_residual.alias("residual"),
            (F.col("effect") + step_size * direction).alias("effect"),
            (next_residual / weight + next_norm / residual_norm * direction).alias(
                "direction"
            ),
        )
