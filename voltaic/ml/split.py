"""Feature assembly, the chronological train/test split with contiguous CV folds, and a random split."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltaic.operators.ranks import nth_smallest
from voltaic.schemas import INTEGER_FEATURES, KEY, LABEL, MODEL_FEATURES

TRAIN_SHARE_NUM, TRAIN_SHARE_DEN = 4, 5
N_FOLDS = 3
SPLIT_SEED = 42


def assemble_features(gold: DataFrame, features: list[str] = MODEL_FEATURES) -> DataFrame:
    """Key, the features in model order (nulls kept, calendar parts as integers) and the label."""
    cols = [F.col(f).cast("int" if f in INTEGER_FEATURES else "double").alias(f) for f in features]
    return gold.select(*KEY, *cols, F.col(LABEL).alias("label"))


def chronological_split(gold: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Number rows by (timestamp, region) and mark the first floor(0.8·n) as training.

    The global row index comes without a one-partition sort of all rows:
    rows are counted per timestamp (one row per hour of the span), a running
    sum over that small table gives each hour's offset, and ``row_number``
    within an hour (a handful of regions) finishes the index. Training rows
    get ``n_folds`` contiguous folds, the first ``n_train mod n_folds`` one
    row longer.
    """
    per_hour = gold.groupBy("timestamp").agg(F.count(F.lit(1)).alias("_c"))
    ordered = Window.orderBy("timestamp").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = per_hour.select(
        "timestamp",
        F.coalesce(F.sum("_c").over(ordered), F.lit(0)).alias("_offset"),
        F.sum("_c").over(everything).alias("_n"),
    )
    within = Window.partitionBy("timestamp").orderBy("region")
    idx = gold.join(offsets, "timestamp").withColumn(
        "row_index", (F.col("_offset") + F.row_number().over(within) - 1).cast("bigint")
    )
    n_train = F.floor(F.col("_n") * TRAIN_SHARE_NUM / TRAIN_SHARE_DEN)
    base = F.floor(n_train / n_folds)
    extra = n_train - base * n_folds
    fold = None
    bound = F.lit(0)
    for k in range(n_folds):
        bound = bound + base + F.when(extra > k, 1).otherwise(0)
        cond = F.col("row_index") < bound
        fold = F.when(cond, F.lit(k)) if fold is None else fold.when(cond, F.lit(k))
    is_train = F.col("row_index") < n_train
    return idx.withColumns(
        {
            "split": F.when(is_train, F.lit("train")).otherwise(F.lit("test")),
            "cv_fold": F.when(is_train, fold).cast("int"),
        }
    ).drop("_offset", "_n")


def shuffled_split(rows: DataFrame, keys: list[str] = KEY, share: tuple[int, int] = (TRAIN_SHARE_NUM, TRAIN_SHARE_DEN),
                   seed: int = SPLIT_SEED) -> DataFrame:
    """Mark exactly floor(share · n) rows as training, drawn at random but the same for the same keys and seed.

    Each row has a place by the hash of its keys, which must tell rows apart;
    those up to the hash at the wanted rank are in. So nothing is sorted as a whole.
    """
    marked = rows.withColumn("_mark", F.xxhash64(F.lit(seed), *keys))
    wanted = rows.count() * share[0] // share[1]
    last = nth_smallest(marked, "_mark", wanted) if wanted else None
    chosen = F.col("_mark") <= F.lit(last) if wanted else F.lit(False)
    return marked.withColumn("split", F.when(chosen, "train").otherwise("test")).drop("_mark")
