"""Type 2 slowly changing dimension (SCD2) validity ranges built from periodic snapshots."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtmart.operators.scans import LAST, Scan, scan_per_group


def build_scd2_versions(
    snapshots: DataFrame,
    key: str,
    period: str,
    tracked: str,
    carried: Sequence[str],
    position: Sequence[str],
    compared_within: Sequence[str] = (),
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Collapse snapshots into SCD2 versions valid from ``start_<period>`` to ``end_<period>``.

    A snapshot is a change if its ``tracked`` value and that of the previous snapshot with the same
    ``key`` and ``compared_within`` columns are both non-null and differ; ``position`` orders
    snapshots within a period. A period with a change starts a new run for its key. Within a run,
    snapshots with equal ``tracked`` and ``carried`` columns form one version. Versions therefore
    span missing periods, and overlap if a ``carried`` column reverts to an earlier value in a run.
    """

    def collapse_snapshots(df: DataFrame, scan: Scan) -> DataFrame:
        lagged = scan(
            df, LAST, F.struct(tracked), [key, *compared_within], [period, *position]
        )
        is_unchanged = F.coalesce(
            F.col(tracked) == F.col("_before")[tracked], F.lit(True)
        )
        # A run is identified by its start period. Changes sort first within a period, so every
        # snapshot in that period is assigned to the new run.
        run_start = F.when(~F.col("_steady"), F.col(period))
        flagged = lagged.withColumn("_steady", is_unchanged).drop("_before")
        return (
            scan(flagged, LAST, run_start, [key], [period, "_steady", *position])
            .groupBy(
                key, *carried, tracked, F.coalesce(run_start, "_before").alias("_run")
            )
            .agg(*_validity_bounds(period), *aggregates)
            .drop("_run")
        )

    return scan_per_group(snapshots, [key], collapse_snapshots)


def find_consecutive_runs(
    df: DataFrame, by: Sequence[str], period: str, ordinal: Column
) -> DataFrame:
    """Find maximal runs of consecutive periods per group (gaps and islands), with ``<period>_count``.

    ``df`` must have at most one row per group and period, and ``ordinal`` numbers the periods.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(period))
    return (
        df.withColumn("_run", ordinal - row_number)
        .groupBy(*by, "_run")
        .agg(
            *_validity_bounds(period), F.count("*").cast("int").alias(f"{period}_count")
        )
        .drop("_run")
    )


def _validity_bounds(period: str) -> list[Column]:
    """Return aggregate expressions for a group's first and last period."""
    return [
        F.min(period).alias(f"start_{period}"),
        F.max(period).alias(f"end_{period}"),
    ]
