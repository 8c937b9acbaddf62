"""folioscope: Spark jobs for portfolio-site crawls, layouts, UI events and saved settings.

The package turns raw crawl HTML into an element table, matches rows by
position, substring or numeric band, flags thresholds, and derives
per-visitor state (theme, open dialogs, menu, saved settings) from ordered
event logs, in batch and with Structured Streaming.

Layout:
  functions/  small per-row helpers (HTML tokenizing, JSON props, dates)
  sources/    declared schemas, readers, copy removal, table stores
  operators/  generic DataFrame operators (elements, lookups, state)
  plans/      the jobs: one function per report, each taking (spark, data_dir)
  streaming/  continuous versions of the jobs with checkpoints and sinks
"""

__version__ = "0.1.0"
