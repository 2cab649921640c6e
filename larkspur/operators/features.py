"""Feature preparation: numeric casts, frequency indexes, imputation, buckets and keyed splits.

Fitting is distributed: frequency indexes rank the distinct values with ``number_rows``
and join them back, so no list of labels has to fit on the driver; means come from one
aggregate; quantile boundaries come from mergeable sketches with a bounded result.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larkspur.operators.numbering import number_rows


def number_or_zero(c: Column) -> Column:
    """The value as a double; text that is not a number, null and NaN become 0.0."""
    x = c.try_cast("double")
    return F.coalesce(F.nanvl(x, F.lit(None).cast("double")), F.lit(0.0))


def number_or_null(c: Column) -> Column:
    """The value as a double; text that is not a number becomes null (NaN stays NaN)."""
    return c.try_cast("double")


def cast_columns(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Cast the listed columns (default: all) to double in one projection."""
    cols = list(cols) if cols is not None else df.columns
    return df.withColumns({c: number_or_null(F.col(c)) for c in cols})


def fill_missing(df: DataFrame, value: float = 0.0, cols: Sequence[str] | None = None) -> DataFrame:
    """Replace null and NaN in numeric columns, which keep their types; other columns are untouched."""
    return df.na.fill(value, subset=None if cols is None else list(cols))


def exclude_columns_like(df: DataFrame, parts: Sequence[str]) -> DataFrame:
    """Leave out columns whose name contains any of ``parts`` (case-sensitive), keeping order."""
    return df.select(*[c for c in df.columns if not any(p in c for p in parts)])


def flag_equals(c: Column, value) -> Column:
    """1 on an exact match, else 0; null gives 0."""
    return F.when(c == F.lit(value), 1).otherwise(0)


def frequency_ranks(df: DataFrame, col: str) -> tuple[DataFrame, int]:
    """Distinct non-null values of ``col`` with ``index`` 0.. by descending count, ties to the smaller value.

    Returns the (value, index, n) table and the number of distinct values.
    """
    counts = (df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("value"))
              .agg(F.count(F.lit(1)).alias("n")).withColumn("__neg_n", -F.col("n")))
    ranked, k = number_rows(counts, ["__neg_n", "value"], name="__rank")
    return ranked.select("value", (F.col("__rank") - 1).alias("index"), "n"), k


def index_by_frequency(df: DataFrame, cols: Sequence[str], suffix: str = "_encode") -> DataFrame:
    """Add ``<col><suffix>``: the frequency index of each value; null gets k, the count of distinct values.

    The index table is joined back on the value; adaptive execution broadcasts it when it
    turns out small and splits skewed values otherwise.  Null values, which may be most of a
    column, get a join key spread by a hash of the row and a null flag that matches nothing,
    so they are neither gathered in one task nor joined.
    """
    ranked = {c: frequency_ranks(df, c) for c in cols}  # on the input itself, before any join
    for c, (ranks, k) in ranked.items():
        lookup = ranks.select(F.col("value").cast("string").alias("__key"), F.lit(False).alias("__null"),
                              F.col("index").alias(c + suffix))
        row_hash = F.xxhash64(*[F.col(x) for x in df.columns])
        keyed = df.withColumns({
            "__null": F.col(c).isNull(),
            "__key": F.coalesce(F.col(c).cast("string"), F.pmod(row_hash, F.lit(1 << 20)).cast("string")),
        })
        df = (keyed.join(lookup, ["__key", "__null"], "left").drop("__key", "__null")
              .withColumn(c + suffix, F.coalesce(F.col(c + suffix), F.lit(k)).cast("double")))
    return df


def impute_mean(df: DataFrame, cols: Sequence[str], suffix: str = "_imputed") -> DataFrame:
    """Replace null and NaN by the column mean of the other values, as ``<col><suffix>``; drop the inputs.

    The means come from one aggregate (one number per column); an all-missing column stays null.
    """
    def usable(c):
        return F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))
    means = df.agg(*[F.avg(usable(c)).alias(c) for c in cols]).collect()[0]
    out = df.withColumns({c + suffix: F.coalesce(usable(c), F.lit(means[c]).cast("double")) for c in cols})
    return out.drop(*cols)


def keyed_split_is_train(key: Column, train_ratio: float = 0.8, seed: int = 42) -> Column:
    """True for training rows: a threshold on the first 32 bits of md5(seed ':' key).

    The split depends only on the key and seed, not on partitioning or row order.
    """
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), key.cast("string")))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return bucket < F.lit(int(train_ratio * 2 ** 32))


def quantile_boundaries(df: DataFrame, cols: Sequence[str], num_buckets: int = 100,
                        relative_error: float = 0.001) -> list[list[float]]:
    """Bucket boundaries per column: -inf, ascending interior boundaries, +inf.

    Interior candidates are the approximate j/num_buckets quantiles (j = 1..num_buckets-1),
    each an actual column value whose rank is within ``relative_error * n`` of the exact
    rank.  Coinciding candidates merge.  One at the column minimum stays and leaves the first
    bucket empty, so a constant column gets two buckets.
    All columns come from one pass of mergeable sketches; the result has at most
    ``num_buckets + 1`` numbers per column.
    """
    probs = [j / num_buckets for j in range(1, num_buckets)]
    per_col = df.approxQuantile(list(cols), probs, relative_error)
    return [[-math.inf, *sorted({0.0 if q == 0 else q for q in qs}), math.inf] for qs in per_col]


def numeric_columns(df: DataFrame, without: Sequence[str] = ()) -> list[str]:
    """The columns stored as numbers, in table order, but for those named in ``without``."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType) and f.name not in without]


def fit_quantile_buckets(df: DataFrame, cols: Sequence[str] | None = None, num_buckets: int = 100,
                         relative_error: float = 0.001) -> Bucketizer:
    """Learn equal-count bucket boundaries (see ``quantile_boundaries``) for the columns, by default all numeric ones.

    Returns a Bucketizer writing ``<col>_bucket`` with bucket k covering low <= x < high;
    it can be saved and loaded like any fitted stage.
    """
    cols = numeric_columns(df) if cols is None else list(cols)
    splits = quantile_boundaries(df, cols, num_buckets, relative_error)
    # A Bucketizer needs two buckets per column; without rows there is one, which gets an extra top
    # boundary at the largest double, so every finite value still lands in bucket 0.
    padded = [b if len(b) > 2 else [-math.inf, sys.float_info.max, math.inf] for b in splits]
    return Bucketizer(splitsArray=padded, inputCols=cols, outputCols=[c + "_bucket" for c in cols])


def apply_buckets(bucketizer: Bucketizer, df: DataFrame, drop_inputs: bool = True) -> DataFrame:
    out = bucketizer.transform(df)
    return out.drop(*bucketizer.getInputCols()) if drop_inputs else out


def vector_categories(df: DataFrame, features: str, names: Sequence[str],
                      max_categories: int = 20) -> DataFrame:
    """Categorical slots of an array column and their value indexes.

    A slot is categorical when it has at most ``max_categories`` distinct values; its values
    get categories 0..k-1 with 0.0 first when present, the rest ascending.  Distinct (slot,
    value) pairs are counted per slot before any ordering, so only small slots are ranked.
    The candidate slot list has at most one entry per slot.
    """
    cells = df.select(F.posexplode(features).alias("slot", "value"))
    # A sketch per slot (a few bytes per task) rules out slots that are clearly continuous,
    # so only candidate slots are de-duplicated exactly.
    estimates = cells.groupBy("slot").agg(F.approx_count_distinct("value", 0.05).alias("approx"))
    candidates = [r.slot for r in estimates.where(F.col("approx") <= 2 * max_categories + 10).collect()]
    slots = cells.where(F.col("slot").isin(candidates)).distinct()
    # candidate slots hold a few dozen distinct values at most, so a window per slot is small
    kept = (slots.withColumn("k", F.count(F.lit(1)).over(Window.partitionBy("slot")))
            .where(F.col("k") <= max_categories))
    order = Window.partitionBy("slot").orderBy((F.col("value") != 0.0).cast("int"), "value")
    names_map = F.create_map(*[x for i, n in enumerate(names) for x in (F.lit(i), F.lit(n))])
    return kept.select(
        F.col("slot").cast("int").alias("slot"),
        names_map[F.col("slot")].alias("feature"),
        "value",
        (F.row_number().over(order) - 1).cast("int").alias("category"),
    )


def index_label(df: DataFrame, col: str, out: str = "label_index"):
    """Fit a label indexer: most frequent label gets 0.0, ties alphabetical; null or unseen labels
    are errors when the fitted model is applied."""
    from pyspark.ml.feature import StringIndexer

    return StringIndexer(inputCol=col, outputCol=out, stringOrderType="frequencyDesc",
                         handleInvalid="error").fit(df)


def assemble_features(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Pack numeric columns into one vector column in list order; a null value is an error."""
    from pyspark.ml.feature import VectorAssembler

    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="error").transform(df)


def index_vector(df: DataFrame, col: str, out: str = "indexed_features", max_categories: int = 20):
    """Fit a slot indexer: slots with at most ``max_categories`` values become category indexes
    (0.0 gets 0, the rest ascending); unseen values are kept in an extra index."""
    from pyspark.ml.feature import VectorIndexer

    return VectorIndexer(inputCol=col, outputCol=out, maxCategories=max_categories,
                         handleInvalid="keep").fit(df)


def train_test_split(df: DataFrame, train_ratio: float = 0.8, seed: int = 42,
                     key: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Unstratified random split.  With ``key`` the split depends only on the key and the seed
    (stable under repartitioning); without it, Spark's seeded ``randomSplit``."""
    if key is None:
        train, test = df.randomSplit([train_ratio, 1 - train_ratio], seed)
        return train, test
    is_train = keyed_split_is_train(F.col(key), train_ratio, seed)
    return df.where(is_train), df.where(~is_train)


def fit_pipeline(df: DataFrame, stages):
    """Fit stages in order and return one reusable model."""
    from pyspark.ml import Pipeline

    return Pipeline(stages=list(stages)).fit(df)


def label_dictionary(df: DataFrame, col: str, out: str = "id") -> DataFrame:
    """Each distinct non-null value of ``col`` with an id 0..n-1 in code-point order.

    Distinct values are numbered with ``number_rows``, so no task holds them all.
    """
    values = df.select(col).where(F.col(col).isNotNull()).distinct()
    numbered, _ = number_rows(values, [col], name="__n")
    return numbered.select(col, (F.col("__n") - 1).cast("int").alias(out))
