"""Per-product normal value ranges learned from history, used to score new rows.

Training rows are loadable landed rows submitted up to a cutoff; rows
submitted after it are scored. Per (target, cleaned product name) the model
keeps the count, mean, standard deviation and the approximate 1st and 99th
percentiles (mergeable summaries, so a hot product is fitted in parallel).
A new row is unusual when its value is NaN, or lies more than ``z`` standard
deviations from the mean and outside the widened percentile band. A product's
range is blended with its target's overall range, by how much history it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchwise.functions.names import clean_name

KEY = ["table_name", "clean_name"]


def with_clean_names(stamped: DataFrame) -> DataFrame:
    """Attach clean_name through a mapping computed once per distinct raw name."""
    names = stamped.select("name").where(F.col("name").isNotNull()).distinct()
    mapping = names.withColumn("clean_name", clean_name("name"))
    return stamped.join(mapping, "name", "left")


def _fit(rows: DataFrame, keys: list[str]) -> DataFrame:
    v = F.col("value")
    usable = rows.where(v.isNotNull() & ~F.isnan(v))
    return usable.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.percentile_approx("value", [0.01, 0.99], 1000).alias("_q"),
    ).select(*keys, "n", "mean", "std", F.col("_q")[0].alias("p01"), F.col("_q")[1].alias("p99"))


def fit(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-product and per-target value models from history rows (with clean_name)."""
    per_product = _fit(history, KEY)
    per_target = _fit(history, ["table_name"])
    return per_product, per_target


def score(
    new_rows: DataFrame, per_product: DataFrame, per_target: DataFrame, z: float = 4.0, prior_rows: float = 20.0
) -> DataFrame:
    """Score rows against a blend of their product's and their target's model.

    The target's model weighs as much as ``prior_rows`` rows of the product, so
    the more history a product has, the more its own range counts.
    """
    p = per_product.select(*KEY, *[F.col(c).alias(f"p_{c}") for c in ("n", "mean", "std", "p01", "p99")])
    t = per_target.select("table_name", *[F.col(c).alias(f"t_{c}") for c in ("n", "mean", "std", "p01", "p99")])
    j = new_rows.join(p, KEY, "left").join(t, "table_name", "left")
    src = F.when(F.col("p_n").isNotNull(), "product").when(F.col("t_n").isNotNull(), "target")

    own = F.coalesce(F.col("p_n") / (F.col("p_n") + prior_rows), F.lit(0.0))

    def pick(c):
        mine, target = F.coalesce(F.col(f"p_{c}"), F.col(f"t_{c}")), F.coalesce(F.col(f"t_{c}"), F.col(f"p_{c}"))
        return own * mine + (1 - own) * target

    mean, std, lo, hi = pick("mean"), pick("std"), pick("p01"), pick("p99")
    band = (hi - lo) * 0.5
    zscore = F.when(std > 0, (F.col("value") - mean) / std)
    outside = (F.col("value") < lo - band) | (F.col("value") > hi + band)
    unusual = F.isnan("value") | (F.coalesce(F.abs(zscore) > z, F.lit(False)) & F.coalesce(outside, F.lit(False)))
    return j.select(
        "table_name", "batch_id", "id", "name", "clean_name", "value", src.alias("model"),
        (lo - band).alias("expected_low"), (hi + band).alias("expected_high"), zscore.alias("score"),
        F.when(F.col("value").isNotNull() & src.isNotNull(), unusual).alias("is_unusual"),
    )
