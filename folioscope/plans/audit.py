"""What is wrong with the current pages: faults that visitors meet, and layouts still to be measured."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioscope.operators import has_class
from folioscope.plans import events as event_jobs
from folioscope.plans import pages as page_jobs
from folioscope.sources import read_table
from folioscope.sources.store import job_dir
from folioscope.sources.tables import read_stored

# Controls that every page of the template has: a header element, and one element of each class.
HEADER = "header"
CONTROL_CLASSES = ("theme-btn", "scrollToTop-btn", "nav-menu-btn", "nav-close-btn", "navigation")


def missing_controls(pages: DataFrame, elements: DataFrame) -> DataFrame:
    """One row per page and control that it lacks; a page without elements lacks them all."""
    wanted = {HEADER: F.col("tag") == HEADER} | {name: has_class(name) for name in CONTROL_CLASSES}
    found = F.array_compact(F.array(*[F.when(condition, F.lit(name)) for name, condition in wanted.items()]))
    have = elements.select("page_id", F.explode(found).alias("name")).groupBy("page_id").agg(F.collect_set("name").alias("have"))
    every = F.array(*map(F.lit, wanted))
    return (pages.join(have, "page_id", "left")
            .select("page_id", F.explode(F.array_except(every, F.coalesce("have", F.array().cast("array<string>")))).alias("subject"))
            .withColumn("pos", F.lit(None).cast("int")))


def triggers_without_dialog(elements: DataFrame) -> DataFrame:
    pairs = event_jobs.paired_dialogs(elements, event_jobs.SERVICE | event_jobs.PORTFOLIO)
    return pairs.where(F.col("dialog_pos").isNull()).select("page_id", F.col("target").alias("subject"), F.col("trigger_pos").alias("pos"))


def sections_without_link(elements: DataFrame) -> DataFrame:
    """Sections that the menu can't highlight: without id, or with one that no link holds."""
    linked = page_jobs.section_links(elements).where("n_matches > 0").select("page_id", "section_id")
    return (page_jobs.sections(elements).join(linked, ["page_id", "section_id"], "left_anti")
            .select("page_id", F.col("section_id").alias("subject"), "pos"))


def links_without_target(elements: DataFrame) -> DataFrame:
    """Menu links to a place on their own page that isn't there; ``#top`` is always there."""
    links = (page_jobs.nav_links(elements).where(F.col("href").rlike("^#(?s:.)") & (F.lower("href") != "#top"))
             .withColumn("id", F.substr("href", F.lit(2))))
    ids = elements.select("page_id", F.try_element_at("attrs", F.lit("id")).alias("id"))
    return links.join(ids, ["page_id", "id"], "left_anti").select("page_id", F.col("href").alias("subject"), "pos")


def page_faults(pages: DataFrame, elements: DataFrame) -> DataFrame:
    """All faults of ``pages`` (``page_id``, ``site_id``) by kind, with what is at fault and its position."""
    faults = {"missing_control": missing_controls(pages, elements), "no_dialog": triggers_without_dialog(elements),
              "no_link": sections_without_link(elements), "no_target": links_without_target(elements)}
    every = reduce(DataFrame.unionByName, [rows.withColumn("fault", F.lit(fault)) for fault, rows in faults.items()])
    return every.join(pages.select("page_id", "site_id"), "page_id").select("page_id", "site_id", "fault", "subject", "pos")


def _current(spark: SparkSession, data_dir: str, store: str) -> tuple[DataFrame, DataFrame]:
    """The current pages, chosen once, and their elements."""
    pages = page_jobs.current_pages(read_table(spark, data_dir, "site_pages")).select("page_id", "site_id", "html")
    pages.write.parquet(f"{store}/current")
    pages = read_stored(spark, f"{store}/current", "page_id long, site_id long, html string")
    return pages, page_jobs.write_elements(spark, pages, f"{store}/elements")


def audit_page_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing controls, triggers without dialog, unlinked sections and dead links of all current pages."""
    return page_faults(*_current(spark, data_dir, job_dir(spark, "audit_page_controls")))


# ------------------------------------------------------ layouts to measure

def unmeasured_layouts(scrolls: DataFrame, layouts: DataFrame, pages: DataFrame, elements: DataFrame) -> DataFrame:
    """Pages and widths with scrolls whose measured sections are not those of the current page.

    ``reason`` is ``missing`` when nothing was measured at that width, else
    ``mismatch``; ``n_events`` and ``n_visitors`` tell how much waits for it.
    """
    listed = F.array_sort(F.collect_set(F.struct("section_pos", "section_id"))).alias("listed")
    width = ["page_id", "viewport_w"]
    measured = layouts.groupBy(*width).agg(listed)
    markup = page_jobs.sections(elements).groupBy("page_id").agg(listed).withColumnRenamed("listed", "current")
    waiting = (scrolls.where(F.col("viewport_w").isNotNull()).groupBy(*width)
               .agg(F.count("*").alias("n_events"), F.count_distinct("visitor_id").alias("n_visitors")))
    reason = F.when(F.col("listed").isNull(), F.lit("missing")).otherwise(F.lit("mismatch"))
    return (waiting.join(pages.select("page_id"), "page_id", "left_semi")
            .join(markup, "page_id", "left").join(measured, width, "left")
            .where(~F.col("listed").eqNullSafe(F.col("current")))
            .select(*width, reason.alias("reason"), "n_events", "n_visitors"))


def plan_layout_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layouts that must be measured so that section statistics stop missing scrolls."""
    pages, elements = _current(spark, data_dir, job_dir(spark, "plan_layout_measurements"))
    scrolls = event_jobs.scroll_events(read_table(spark, data_dir, "ui_events").where(F.col("scroll_y").isNotNull()))
    return unmeasured_layouts(scrolls, read_table(spark, data_dir, "section_layouts"), pages, elements)
