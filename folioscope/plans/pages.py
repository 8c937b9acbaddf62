"""Crawl and markup jobs: current pages, element table and markup reports.

The crawl log (``site_pages``) holds every fetch of every page, with
redelivered rows, failed fetches and broken markup. ``current_pages`` keeps
each page's latest usable fetch; the element table is extracted from those
pages once per job and every markup report (navigation links, sections,
theme button, dialog pairs, section-to-link lookup, layout checks) is a
window or aggregate over it, partitioned by page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folioscope.operators import (Step, explode_elements, first_containing, has_class,
                                  latest_value, select_elements)
from folioscope.operators.lookups import pair_within
from folioscope.sources import read_table
from folioscope.sources.runs import add_run, read_runs
from folioscope.sources.store import job_dir
from folioscope.sources.tables import append_new, read_stored

CURRENT_COLUMNS = ["page_id", "site_id", "url", "fetch_id", "fetched_at", "html", "n_fetches"]
FETCH_ORDER = ["fetched_at", "fetch_id"]
ELEMENT_COLUMNS = ["page_id", "pos", "last_pos", "tag", "attrs", "classes", "text"]

# Schemas of the stored crawl tables.
FETCH_LOG_SCHEMA = "fetch_id long, page_id long, status int, fetched_at timestamp"
FETCH_QUARANTINE_SCHEMA = "fetch_id long, page_id long, status int, reason string"
CURRENT_SCHEMA = "page_id long, site_id long, url string, fetch_id long, fetched_at timestamp, html string"
ELEMENTS_SCHEMA = ("page_id long, pos int, last_pos int, tag string, attrs map<string,string>, "
                   "classes array<string>, text string")
STORED_ELEMENTS_SCHEMA = ("page_id long, fetch_id long, fetched_at timestamp, pos int, last_pos int, tag string, "
                          "attrs map<string,string>, classes array<string>, text string")

# Class tokens of the portfolio page template: dialog triggers and dialogs.
SERVICE_TRIGGER = "learn-more-btn"
SERVICE_DIALOG = "service-modal"
PORTFOLIO_TRIGGER = "img-card"
PORTFOLIO_DIALOG = "portfolio-model"
NAV_BLOCK = "nav-items"
THEME_BUTTON = "theme-btn"


# ------------------------------------------------------------ crawl log

def fetch_meta(site_pages: DataFrame, unusable: bool = False) -> DataFrame:
    """One row per fetch_id without its HTML: status, time, usability and quarantine reason.

    Usability is decided on the scan side, so only a flag crosses the
    shuffle, and copies are combined map-side before it.
    """
    blank = F.col("html").isNull() | F.col("html").rlike(r"^\s*$")
    reason = F.when(F.col("status") != 200, F.lit("status")).when(blank, F.lit("empty"))
    meta = site_pages.select("fetch_id", "page_id", "site_id", "url", "status", "fetched_at",
                             reason.alias("reason"))
    # Copies are equal, so a filter on them may come before they are combined.
    return (meta.where(F.col("reason").isNotNull()) if unusable else meta).dropDuplicates(["fetch_id"])


def with_html(site_pages: DataFrame, chosen: DataFrame) -> DataFrame:
    """Attach the HTML of the chosen ``(page_id, fetch_id)`` rows, one row per fetch.

    Only the chosen fetches' HTML moves; their copies are combined map-side.
    """
    html = (site_pages.select("page_id", "fetch_id", "html")
            .join(chosen.select("page_id", "fetch_id"), ["page_id", "fetch_id"], "left_semi")
            .dropDuplicates(["page_id", "fetch_id"]))
    return chosen.join(html, ["page_id", "fetch_id"])


def current_pages(site_pages: DataFrame) -> DataFrame:
    """Each page's latest usable fetch (by fetched_at, then fetch_id) and its fetch count.

    The pick runs on fetch metadata (aggregates with map-side combining); the
    HTML is then fetched for the winners only.
    """
    meta = fetch_meta(site_pages)
    best = F.max(F.when(F.col("reason").isNull(),
                        F.struct("fetched_at", "fetch_id", "site_id", "url")))
    winners = (meta.groupBy("page_id")
               .agg(best.alias("_w"), F.count(F.lit(1)).alias("n_fetches"))
               .where(F.col("_w").isNotNull())
               .select("page_id", "_w.site_id", "_w.url", "_w.fetch_id", "_w.fetched_at",
                       F.col("n_fetches").cast("long").alias("n_fetches")))
    return with_html(site_pages, winners).select(*CURRENT_COLUMNS)


def quarantined_fetches(site_pages: DataFrame) -> DataFrame:
    """Fetches that cannot feed extraction, with the reason."""
    return quarantined(fetch_meta(site_pages, unusable=True))


def quarantined(meta: DataFrame) -> DataFrame:
    return meta.where(F.col("reason").isNotNull()).select("fetch_id", "page_id", "status", "reason")


def ingest_fetches(spark: SparkSession, site_pages: DataFrame, store: str) -> None:
    """Merge a batch of crawl rows into the stored crawl tables under ``store``.

    * ``fetches``: one metadata row per distinct fetch_id seen (no HTML);
    * ``quarantine``: unusable fetches with their reason;
    * ``current``: one row per page, its latest usable fetch; a newer usable
      fetch replaces the row, older or repeated fetches leave it as it is.
    """
    meta = fetch_meta(site_pages).persist()
    try:
        append_new(spark, meta.select("fetch_id", "page_id", "status", "fetched_at"),
                   f"{store}/fetches", ["fetch_id"])
        append_new(spark, quarantined(meta), f"{store}/quarantine", ["fetch_id"])
        winners = latest_value(meta.where(F.col("reason").isNull()), ["page_id"], FETCH_ORDER,
                               ["site_id", "url", "fetch_id", "fetched_at"])
        add_run(with_html(site_pages, winners).select("page_id", "site_id", "url", "fetch_id", "fetched_at", "html"),
                f"{store}/current", CURRENT_SCHEMA, latest_fetches)
    finally:
        meta.unpersist()


def latest_fetches(pages: DataFrame) -> DataFrame:
    """One row per page, its latest fetch; chosen without moving the HTML of the others."""
    latest = latest_value(pages, ["page_id"], FETCH_ORDER, ["fetch_id"])
    return pages.join(latest, ["page_id", "fetch_id"], "left_semi").dropDuplicates(["page_id"])


def stored_current(spark: SparkSession, store: str) -> DataFrame:
    return read_runs(spark, f"{store}/current", CURRENT_SCHEMA, latest_fetches)


def read_current(spark: SparkSession, store: str) -> DataFrame:
    """The stored current pages with ``n_fetches``, the page's distinct fetches so far.

    The count is read from the fetch log (metadata only), so fetches that
    never win still count.
    """
    counts = (read_stored(spark, f"{store}/fetches", FETCH_LOG_SCHEMA).groupBy("page_id")
              .agg(F.count(F.lit(1)).cast("long").alias("n_fetches")))
    return (stored_current(spark, store).join(counts, "page_id")
            .select(*CURRENT_COLUMNS))


def ingest_page_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stored current-pages table from the crawl log and return it."""
    store = job_dir(spark, "ingest_page_fetches")
    ingest_fetches(spark, read_table(spark, data_dir, "site_pages"), store)
    return read_current(spark, store)


def quarantine_page_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the crawl rows set aside from extraction."""
    store = job_dir(spark, "quarantine_page_fetches")
    append_new(spark, quarantined_fetches(read_table(spark, data_dir, "site_pages")),
               f"{store}/quarantine", ["fetch_id"])
    return read_stored(spark, f"{store}/quarantine", FETCH_QUARANTINE_SCHEMA)


# --------------------------------------------------------------- elements

def page_elements(current: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The element table of the current pages."""
    return explode_elements(current, "page_id", "html", carry=carry)


def write_elements(spark: SparkSession, current: DataFrame, path: str) -> DataFrame:
    """Extract the element table of ``current`` pages into ``path`` and return it read back.

    Reports read the written table: the pages are tokenized once, and every
    report branch scans Parquet with only the columns it needs.
    """
    page_elements(current).write.parquet(path)
    return read_stored(spark, path, ELEMENTS_SCHEMA)


def current_elements(spark: SparkSession, data_dir: str, job: str = "page_elements") -> DataFrame:
    """The element table of the current pages of the crawl log at ``data_dir``."""
    path = f"{job_dir(spark, job)}/elements"
    return write_elements(spark, current_pages(read_table(spark, data_dir, "site_pages")), path)


def extract_page_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the element table of the current pages and return it."""
    return current_elements(spark, data_dir, "extract_page_elements")


def nav_links(elements: DataFrame) -> DataFrame:
    """``a`` elements inside the nav-items block: page, position, href and text."""
    return (select_elements(elements, Step(class_token=NAV_BLOCK), Step(tag="a"))
            .select("page_id", "pos", F.try_element_at("attrs", F.lit("href")).alias("href"), "text"))


def select_nav_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return nav_links(current_elements(spark, data_dir))


def sections(elements: DataFrame) -> DataFrame:
    """Section elements with their order on the page and their id."""
    w = Window.partitionBy("page_id").orderBy("pos")
    return (elements.where(F.col("tag") == "section")
            .select("page_id", "pos",
                    (F.row_number().over(w) - 1).cast("int").alias("section_pos"),
                    F.try_element_at("attrs", F.lit("id")).alias("section_id")))


def select_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    return sections(current_elements(spark, data_dir))


def theme_buttons(elements: DataFrame) -> DataFrame:
    """The first element carrying the theme-btn class, per page."""
    return (select_elements(elements.select("page_id", "pos", "tag", "classes", "attrs", "last_pos"),
                            Step(class_token=THEME_BUTTON), first=True)
            .select("page_id", "pos", "tag", "classes"))


def first_theme_button(spark: SparkSession, data_dir: str) -> DataFrame:
    return theme_buttons(current_elements(spark, data_dir))


def dialog_pairs(elements: DataFrame, trigger: str, dialog: str) -> DataFrame:
    """The i-th trigger of a page paired with its i-th dialog and the dialog's title.

    The title is the text of the dialog's lowest-pos ``h3`` descendant: the
    first ``h3`` after the dialog in document order, when it lies within the
    dialog's span. One window pass per page finds it.
    """
    marked = (elements
              .withColumn("_t", has_class(trigger))
              .withColumn("_d", has_class(dialog))
              .where(F.col("_t") | F.col("_d") | (F.col("tag") == "h3")))
    after = Window.partitionBy("page_id").orderBy("pos").rowsBetween(1, Window.unboundedFollowing)
    next_h3 = F.first(F.when(F.col("tag") == "h3", F.struct("pos", "text")), ignorenulls=True).over(after)
    marked = (marked.withColumn("_h3", next_h3)
              .withColumn("title", F.when(F.col("_h3.pos") <= F.col("last_pos"), F.col("_h3.text"))))
    pairs = pair_within(marked, ["page_id"], ["pos"], F.col("_t"), F.col("_d"), ["pos"],
                        ["pos", "title"])
    return pairs.select("page_id", "idx", F.col("l.pos").alias("trigger_pos"),
                        F.col("r.pos").alias("dialog_pos"), F.col("r.title").alias("dialog_title"))


def pair_service_dialogs(spark: SparkSession, data_dir: str) -> DataFrame:
    return dialog_pairs(current_elements(spark, data_dir), SERVICE_TRIGGER, SERVICE_DIALOG)


def pair_portfolio_dialogs(spark: SparkSession, data_dir: str) -> DataFrame:
    return dialog_pairs(current_elements(spark, data_dir), PORTFOLIO_TRIGGER, PORTFOLIO_DIALOG)


def section_links(elements: DataFrame) -> DataFrame:
    """Per page and section id, the first nav link whose href contains the id."""
    needles = sections(elements).where(F.length("section_id") > 0).select("page_id", "section_id")
    found = first_containing(needles, nav_links(elements), ["page_id"], "section_id", "href", "pos")
    return found.select("page_id", "section_id", F.col("pos").alias("link_pos"), "href", "n_matches")


def resolve_section_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return section_links(current_elements(spark, data_dir))


def sections_without_nav_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Section ids that no navigation link of their page points to."""
    return (section_links(current_elements(spark, data_dir))
            .where(F.col("n_matches") == 0).select("page_id", "section_id"))


def dialog_count_mismatches(elements: DataFrame) -> DataFrame:
    """Pages whose number of dialog triggers differs from their number of dialogs."""
    kinds = [("service", SERVICE_TRIGGER, SERVICE_DIALOG),
             ("portfolio", PORTFOLIO_TRIGGER, PORTFOLIO_DIALOG)]
    counts = elements.groupBy("page_id").agg(*[
        F.count_if(has_class(tok)).alias(f"{kind}_{side}")
        for kind, trig, dlg in kinds for side, tok in (("t", trig), ("d", dlg))])
    per_kind = counts.select("page_id", F.explode(F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.col(f"{kind}_t").alias("n_triggers"),
                 F.col(f"{kind}_d").alias("n_dialogs")) for kind, _, _ in kinds])).alias("k"))
    return (per_kind.select("page_id", "k.kind", F.col("k.n_triggers").cast("long").alias("n_triggers"),
                            F.col("k.n_dialogs").cast("long").alias("n_dialogs"))
            .where(F.col("n_triggers") != F.col("n_dialogs")))


def unmatched_dialog_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    return dialog_count_mismatches(current_elements(spark, data_dir))


def layout_mismatches(layouts: DataFrame, current: DataFrame, elements: DataFrame) -> DataFrame:
    """Measured layout sections whose id disagrees with the markup section of the same order."""
    layout = (layouts.select("page_id", "viewport_w", "section_pos", "section_id").distinct()
              .join(current.select("page_id"), "page_id", "left_semi"))
    markup = sections(elements).select("page_id", "section_pos",
                                       F.col("section_id").alias("markup_section_id"),
                                       F.lit(True).alias("_has"))
    joined = layout.join(markup, ["page_id", "section_pos"], "left")
    differs = F.col("_has").isNull() | ~F.col("section_id").eqNullSafe(F.col("markup_section_id"))
    return (joined.where(differs)
            .select("page_id", "viewport_w", "section_pos",
                    F.col("section_id").alias("layout_section_id"), "markup_section_id"))


def layout_markup_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    store = job_dir(spark, "layout_markup_mismatch")
    # The current pages feed both the element table and the page filter:
    # write them once instead of picking them twice from the crawl log.
    current_pages(read_table(spark, data_dir, "site_pages")).select(
        "page_id", "html").write.parquet(f"{store}/current")
    current = read_stored(spark, f"{store}/current", "page_id long, html string")
    elements = write_elements(spark, current, f"{store}/elements")
    return layout_mismatches(read_table(spark, data_dir, "section_layouts"), current, elements)


# ------------------------------------------------------- element refresh

def refresh_elements(spark: SparkSession, site_pages: DataFrame, store: str) -> None:
    """Bring the stored element table in step with a new batch of crawl rows.

    The batch is merged into the current-pages table; pages whose current
    fetch differs from the fetch their stored elements came from are
    extracted again and replace their old rows. Other pages are not touched.
    Every extracted page also has a row without position that names its
    fetch: it replaces the old elements of a page that has none any more.
    ``read_elements`` leaves these rows out.
    """
    ingest_fetches(spark, site_pages, store)
    path = f"{store}/elements"
    done = read_runs(spark, path, STORED_ELEMENTS_SCHEMA).where(F.col("pos").isNull())
    changed = (stored_current(spark, store).select("page_id", *FETCH_ORDER, "html")
               .join(done.select("page_id", "fetch_id"), ["page_id", "fetch_id"], "left_anti"))
    fresh = page_elements(changed, carry=("fetch_id", "fetched_at")).unionByName(
        changed.select("page_id", *FETCH_ORDER), allowMissingColumns=True)
    add_run(fresh, path, STORED_ELEMENTS_SCHEMA, _latest_elements)


def _latest_elements(elements: DataFrame) -> DataFrame:
    """Of each page the rows of its latest fetch."""
    fetches = elements.where(F.col("pos").isNull())
    return elements.join(latest_value(fetches, ["page_id"], FETCH_ORDER, ["fetch_id"]), ["page_id", "fetch_id"], "left_semi")


def read_elements(spark: SparkSession, store: str) -> DataFrame:
    return (read_runs(spark, f"{store}/elements", STORED_ELEMENTS_SCHEMA, _latest_elements)
            .where(F.col("pos").isNotNull())
            .select("page_id", "fetch_id", *ELEMENT_COLUMNS[1:]))


def refresh_page_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep a stored element table in step with the crawl and return it."""
    store = job_dir(spark, "refresh_page_elements")
    refresh_elements(spark, read_table(spark, data_dir, "site_pages"), store)
    return read_elements(spark, store)


# ------------------------------------------------------------ reference SQL
# DuckDB SQL over the raw tables stating what the crawl-log jobs return.

CURRENT_PAGES_SQL = r"""
WITH f AS (SELECT DISTINCT ON (fetch_id) * FROM site_pages),
u AS (SELECT * FROM f WHERE status = 200 AND html IS NOT NULL
                        AND NOT regexp_matches(html, '^\s*$')),
w AS (SELECT * FROM u QUALIFY row_number() OVER (
        PARTITION BY page_id ORDER BY fetched_at DESC, fetch_id DESC) = 1),
n AS (SELECT page_id, count(*) AS n_fetches FROM f GROUP BY page_id)
SELECT w.page_id, w.site_id, w.url, w.fetch_id, w.fetched_at, w.html, n.n_fetches
FROM w JOIN n USING (page_id)
"""

QUARANTINED_FETCHES_SQL = r"""
WITH f AS (SELECT DISTINCT ON (fetch_id) * FROM site_pages)
SELECT fetch_id, page_id, status,
       CASE WHEN status <> 200 THEN 'status' ELSE 'empty' END AS reason
FROM f
WHERE status <> 200 OR html IS NULL OR regexp_matches(html, '^\s*$')
"""
