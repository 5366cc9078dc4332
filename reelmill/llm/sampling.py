"""Hash-based sampling of training data to a fixed budget, independent of corpus size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, isnull, log2, shiftrightunsigned, xxhash64

from reelmill.llm.lookups import join_lookup, materialize_with_count

# Rows are bucketed by hash into log-scale levels. Including this many more levels doubles the sample size.
LEVELS_PER_DOUBLING = 32


def sample_within_budget(
    df: DataFrame, keys: list[str], cost: Column, budget: int, per: str = ""
) -> DataFrame:
    """Return a uniform sample with a total ``cost`` of about ``budget``, or all rows if they fit within it.

    If ``per`` names a column, the sample is stratified by it and the budget applies to each stratum.

    Whole levels are included, lowest probability first, until the budget is reached, so the last level may exceed
    it by about 2% or by the rows of one key. The sample depends on a hash of ``keys``, not on partitioning, and
    the input rows are not shuffled.
    """
    uniform_hash = (shiftrightunsigned(xxhash64(*keys), 11) + 1) / 2.0**53
    level = floor(log2(uniform_hash) * LEVELS_PER_DOUBLING)
    bucketed_df = df.withColumns(
        {"_level": level, "_stratum": col(per) if per else isnull(keys[0])}
    )
    level_costs_df = bucketed_df.groupBy("_stratum", "_level").agg(
        F.sum(cost).alias("cost")
    )
    preceding_cost = F.sum("cost").over(
        Window.partitionBy("_stratum").orderBy("_level")
    ) - col("cost")
    selected_levels_df = level_costs_df.withColumn("spent", preceding_cost).filter(
        col("spent") < budget
    )
    cutoffs = materialize_with_count(
        selected_levels_df.groupBy("_stratum").agg(F.max("_level").alias("_last_level"))
    )
    return (
        join_lookup(bucketed_df, cutoffs, ["_stratum"])
        .filter("_level <= _last_level")
        .select(*df.columns)
    )
