"""Taste runs straight from the raw log and feed files of chosen tenants."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from newsloom.plans.inputs import DEFAULT_AS_OF, TasteInputs
from newsloom.plans.taste import taste_lists
from newsloom.session import scratch_dir
from newsloom.sources.raw import raw_click_lines, raw_feed_lines


def tenant_folder_runs(history: DataFrame, root: str, hours: Mapping[str, int], as_of=DEFAULT_AS_OF,
                       store: str | None = None) -> DataFrame:
    """Backfilled taste recommendations of the tenants in ``hours``, each with a window of its own.

    ``root`` holds one folder per tenant, with click logs under ``yyyy/MM/dd/HH/`` and the feed under ``similar/``.  Only the
    chosen tenants' folders are read, and only the hours of their windows.  ``history`` is the stored history
    table.  Trending lists, histories and recommendations are stored below ``store``.
    """
    spark = history.sparkSession
    inputs = TasteInputs(raw_click_lines(spark, root, as_of, hours), raw_feed_lines(spark, root, hours),
                         history, as_of, persist=True)
    return taste_lists(inputs, store or scratch_dir(spark, "folder-runs"))
