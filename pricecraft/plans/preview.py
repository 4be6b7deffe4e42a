"""What changed settings would do to the next night's prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecraft.plans.inputs import SETTINGS_FREE, JobInputs
from pricecraft.plans.pricing import build_features, decide
from pricecraft.sources.settings import read_settings_sheet

COMPARED = ("category", "strategy", "recom_change", "recom_price", "min_discount", "max_discount")
KEY = ["style", "country_code"]


def preview_settings(inp: JobInputs, changed_cells: DataFrame) -> DataFrame:
    """The styles and countries whose recommended price the settings in
    ``changed_cells`` would move, with the decision under the present settings
    (``..._now``) and under the changed ones (``..._then``).

    The catalog is priced twice over the same orders, stock, ads and history; only
    what depends on settings is worked out again. Nothing is stored for later nights.
    """
    changed = JobInputs(inp.spark, inp.t.folder, inp.cfg, history=inp.history, given={"settings": inp.keep(read_settings_sheet(changed_cells))})
    now = decisions(inp)
    changed.reuse(inp, SETTINGS_FREE)
    then = decisions(changed)
    sides = [d.select(*KEY, *extra, *[F.col(c).alias(f"{c}_{when}") for c in COMPARED]) for d, when, extra in ((now, "now", ["brand", "price"]), (then, "then", []))]
    both = sides[0].join(sides[1], KEY)
    moved = ~F.col("recom_price_now").eqNullSafe(F.col("recom_price_then"))
    return both.where(moved).withColumn("change", F.col("recom_price_then") - F.col("recom_price_now"))


def decisions(inp: JobInputs) -> DataFrame:
    features = inp.keep(build_features(inp))
    return inp.keep(decide(features, inp))
