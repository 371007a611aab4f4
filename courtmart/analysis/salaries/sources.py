"""Comparison of salary data from the two source sites."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtmart import schemas
from courtmart.functions.names import before_comma
from courtmart.functions.seasons import season_from_range
from courtmart.functions.values import read_money
from courtmart.plans.bronze.page_loads import get_latest_crawl_rows
from courtmart.sources import sites
from courtmart.sources.inputs import read_input


def union_salary_sources(salaries: DataFrame, payroll: DataFrame) -> DataFrame:
    """Union both raw tables, filling missing columns with null. Names are not reconciled."""
    current_site = salaries.withColumns(
        {
            "site": F.lit(sites.SALARIES.site),
            "player": before_comma(F.col("player_pos")),
        }
    )
    older_site = payroll.withColumn("site", F.lit(sites.PAYROLL.site))
    return current_site.unionByName(older_site, allowMissingColumns=True).select(
        "site",
        *schemas.SOURCE_POSITION,
        "player",
        "team",
        F.coalesce(season_from_range(F.col("season")), "season").alias("season"),
        read_money(F.col("salary")).alias("salary"),
        read_money(F.col("adjusted_salary")).alias("adjusted_salary"),
    )


def find_salary_discrepancies(combined: DataFrame) -> DataFrame:
    """Find player-seasons in ``union_salary_sources`` output whose top salary differs by site."""

    def max_salary_for_site(layout: sites.Layout) -> Column:
        return F.max(F.when(F.col("site") == layout.site, F.col("salary")))

    return (
        combined.groupBy("player", "season")
        .agg(
            max_salary_for_site(sites.SALARIES).alias("current_site_salary"),
            max_salary_for_site(sites.PAYROLL).alias("older_site_salary"),
        )
        .withColumn(
            "difference", F.col("current_site_salary") - F.col("older_site_salary")
        )
        .filter(F.col("difference") != 0)
    )


def salary_sources_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report salaries from the latest crawls of the current and older sites."""
    fetches = read_input(spark, data_dir, schemas.PAGE_FETCHES)
    return union_salary_sources(
        get_latest_crawl_rows(fetches, sites.SALARIES),
        get_latest_crawl_rows(fetches, sites.PAYROLL),
    )


def salary_source_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report salary discrepancies between the two sites for the same player and season."""
    return find_salary_discrepancies(salary_sources_union(spark, data_dir))
