"""One-pass approximate aggregates: distinct counts, quantiles and heavy hitters.

Distinct counts use DataSketches HLL sketches, which keep small sets in an
almost exact list form and switch to registers only as they grow; quantiles
use Spark's percentile sketch. Both keep a bounded buffer per group and merge
partial buffers before the shuffle, and so does the sketch of frequent terms.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the HLL register count: relative error about 1.04 / sqrt(2 ** lg_k)
# (0.4% at 16, 0.2% at 18); dense sketches take 2 ** lg_k bytes per group.
PARENT_REVIEWERS_LG_K = 16
MONTHLY_USERS_LG_K = 18

# Quantiles of helpful votes and the sketch accuracy (relative error 1/accuracy).
VOTE_QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10_000

# Heavy hitters, and the terms that their sketch keeps count of.
TOP_TERMS = 100
TRACKED_TERMS = 20_000


def approx_distinct(df: DataFrame, keys: Sequence[str], col: str, out: str, lg_k: int) -> DataFrame:
    """Estimated distinct non-NULL values of ``col`` per group (HLL sketch)."""
    sketch = F.hll_sketch_agg(F.col(col), lg_k)
    return df.groupBy(*keys).agg(F.hll_sketch_estimate(sketch).cast("long").alias(out))


def approx_quantiles(df: DataFrame, keys: Sequence[str], col: str,
                     quantiles: Sequence[float] = VOTE_QUANTILES,
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Quantiles of ``col`` per group, each a value present in the group; named
    p50, p90, p99 for 0.5, 0.9, 0.99."""
    est = F.percentile_approx(col, list(quantiles), accuracy).alias("_q")
    names = [f"p{round(q * 100)}" for q in quantiles]
    out = df.groupBy(*keys).agg(est)
    return out.select(*keys, *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])


def approx_top_terms(docs: DataFrame, k: int = TOP_TERMS, tracked: int = TRACKED_TERMS, col: str = "terms") -> DataFrame:
    """Approximately the ``k`` most frequent terms with their counts, from a frequent-items sketch.

    Counts are within four ``tracked``-ths of all occurrences. Documents
    without terms give no row.
    """
    terms = docs.select(F.explode(col).alias("term"))
    top = terms.agg(F.expr(f"approx_top_k(term, {int(k)}, {int(tracked)})").alias("_top"))
    return top.select(F.inline("_top")).select(F.col("item").alias("term"), F.col("count").alias("approx_count"))
