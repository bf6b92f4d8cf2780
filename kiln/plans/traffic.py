"""Traffic of the feeds beyond the monthly reports.

Monthly reports keep the largest entries only, so they cannot be added up.
These jobs read every positive entry of the files that count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.operators import feeds as FD
from kiln.operators.positions import join_groups
from kiln.plans.feeds import FeedTables, feed_entries
from kiln.runtime import materialize

TOP_ENTRIES = 1000
EARLIER_MONTHS = 3


def unpruned_entries(t: FeedTables, report: str | None = None) -> DataFrame:
    """Every positive entry of the newest file of each advertiser, end date, audience and report.

    A key that a file repeats counts once, with its smallest value.
    """
    files = t.manifest()
    winners = FD.latest_feeds(files if report is None else files.where(F.col("report") == report))
    mine = files.join(winners.select("path"), "path", "left_semi")
    entries = FD.positive_entries(FD.key_value_rows(FD.parsed_rows(t.lines_of(mine), mine)))
    once = entries.groupBy("path", F.col("key").alias("entry")).agg(F.min("value").alias("value"))
    return once.join(winners.select("path", "advertiser", "end_date", "audience", "report"), "path").drop("path")


def top_of_year(entries: DataFrame, k: int = TOP_ENTRIES) -> DataFrame:
    """The ``k`` largest entries of each advertiser, year, audience and report, with their share of the whole."""
    group = ["advertiser", "year", "audience", "report"]
    totals = materialize(entries.groupBy("advertiser", F.substring("end_date", 1, 4).alias("year"), "audience", "report", "entry")
                         .agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("n_periods")), "year-totals")
    whole = totals.groupBy(*group).agg(F.sum("total").alias("__all"))
    return join_groups(FD.top_k(totals, group, "entry", "total", k), whole, group).select(
        *group, "position", "entry", "total", "n_periods", (F.col("total") / F.col("__all")).alias("share"))


def yearly_top_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Each advertiser's largest pages, products and terms of the year."""
    return top_of_year(unpruned_entries(FeedTables.load(spark, folder)))


def section_traffic(pages: DataFrame) -> DataFrame:
    """Views of each site section: the part of a page's path up to its second slash.

    Queries and fragments do not make another page.  What is no path belongs to the section without a name.
    """
    page = F.regexp_extract(F.regexp_replace("entry", r"(?U)^\s+|\s+\z", ""), r"(?s)^[^?#]*", 0)
    section = F.when(page.startswith("/"), F.split_part(page, F.lit("/"), F.lit(2))).otherwise("")
    group = ["advertiser", "end_date", "audience"]
    per_page = pages.groupBy(*group, section.alias("section"), page.alias("page")).agg(F.sum("value").alias("views"))
    sections = materialize(per_page.groupBy(*group, "section").agg(
        F.count(F.lit(1)).alias("n_pages"), F.sum("views").alias("views")), "sections")
    whole = sections.groupBy(*group).agg(F.sum("views").alias("__all"))
    return join_groups(sections, whole, group).select(
        *group, "section", "n_pages", "views", (F.col("views") / F.col("__all")).alias("share"))


def site_section_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """How much traffic each section of an advertiser's site gets, small pages included."""
    return section_traffic(unpruned_entries(FeedTables.load(spark, folder), "pages"))


def _median(ordered: Column) -> Column:
    """The median of a sorted array; of an even number, the mean of the middle two."""
    n = F.size(ordered)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def unusual_numbers(entries: DataFrame, earlier: int = EARLIER_MONTHS) -> DataFrame:
    """Compare each monthly number of the reports with those of the months before.

    ``expected`` is the median of the earlier numbers, ``spread`` the median of
    their distances from it, and ``score`` how many spreads the number is away.
    Numbers with fewer than ``earlier`` months before them are left out.  An
    entry has one number a month, so its history fits in a row.
    """
    entry = ["advertiser", "audience", "report", "entry"]
    history = FD.monthly_numbers(entries).groupBy(*entry).agg(
        F.array_sort(F.collect_list(F.struct("month", "number"))).alias("h")).where(F.size("h") > earlier)
    each = history.select(*entry, F.posexplode(F.transform("h", lambda now, i: F.struct(
        now["month"].alias("month"), now["number"].alias("value"),
        F.array_sort(F.transform(F.slice("h", 1, i), lambda x: x["number"])).alias("before")))).alias("i", "r")).where(F.col("i") >= earlier)
    scored = each.select(*entry, "r.*").withColumn("n_earlier", F.size("before").cast("long")) \
        .withColumn("expected", _median(F.col("before")))
    distances = F.array_sort(F.transform("before", lambda x: F.abs(x - F.col("expected"))))
    scored = scored.withColumn("spread", _median(distances))
    return scored.select("advertiser", "month", "audience", "report", "entry", "value", "n_earlier", "expected", "spread",
                         ((F.col("value") - F.col("expected")) / F.nullif("spread", F.lit(0.0))).alias("score"))


def unusual_report_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Every number of the monthly reports scored against its own history."""
    return unusual_numbers(feed_entries(spark, folder))
