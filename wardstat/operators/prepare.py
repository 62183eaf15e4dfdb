"""Model input preparation: roles, split, imputation, scaling and encoding.

Every statistic is fitted on training rows only and returned as a small
table (one row per feature or per category), so applying it to all rows is
a broadcast of a bounded table followed by column arithmetic.

Scale notes:

* The split ranks rows by a seeded hash without a window over the whole
  class: a histogram of hash prefixes (bounded size) locates each class's
  cut bucket, and only rows inside that bucket are ranked.
* Exact medians rank only the values between two approximate quantiles around
  the middle; the values below them are counted.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardstat.session import checkpoint_dir
from wardstat.schemas import CATEGORICAL_FEATURES, LABEL, NUMERIC_FEATURES

ID_COLUMNS = ("Encounter_Id", "Patient_Id")
EXCLUDED_COLUMNS = ("Days_To_Readmission",)
WEIGHTS = ("balanced_weight", "boosted_weight")
HASH_BUCKETS = 1 << 16
# Values on either side of a median that are ranked exactly.
MEDIAN_ROWS = 500_000
# Training categories that a row is paired with in one piece of work.
CATEGORY_CHUNK = 1_000


# ---------------------------------------------------------------- roles

def select_features(matrix: DataFrame, label: str = LABEL, ids=ID_COLUMNS,
                    excluded=EXCLUDED_COLUMNS) -> DataFrame:
    """Modelling role of each matrix column, derived from the matrix schema.

    Ids and leaking columns are set aside, the label is separated, text
    columns are categorical and every other column is numeric.
    """
    rows = []
    for pos, field in enumerate(matrix.schema.fields, start=1):
        if field.name in ids:
            role = "id"
        elif field.name in excluded:
            role = "excluded"
        elif field.name == label:
            role = "label"
        elif isinstance(field.dataType, T.StringType):
            role = "categorical"
        else:
            role = "numeric"
        rows.append((field.name, role, pos))
    spark = matrix.sparkSession
    return spark.createDataFrame(rows, "column_name string, role string, position int")


def feature_roles(matrix: DataFrame) -> tuple[list[str], list[str]]:
    """(numeric, categorical) feature names in matrix order."""
    roles = [(r.column_name, r.role) for r in select_features(matrix).orderBy("position").collect()]
    return ([n for n, r in roles if r == "numeric"], [n for n, r in roles if r == "categorical"])


# ---------------------------------------------------------------- split

def _largest_remainder(class_counts: dict, total: int) -> dict:
    n = sum(class_counts.values())
    base = {c: (total * k) // n for c, k in class_counts.items()}
    left = total - sum(base.values())
    order = sorted(class_counts, key=lambda c: (-((total * class_counts[c]) % n), c))
    for c in order[:left]:
        base[c] += 1
    return base


def stratified_split(df: DataFrame, label: str = LABEL, id_col: str = "Encounter_Id",
                     test_size: float = 0.2, seed: int = 42,
                     buckets: int = HASH_BUCKETS) -> DataFrame:
    """Add ``split`` ('train' / 'test') with exactly ``ceil(test_size * n)`` test rows.

    The test total is shared between classes by largest remainder; within a
    class the rows with the smallest ``md5(seed:id)`` are taken, so the
    split does not depend on partitioning.
    """
    spark = df.sparkSession
    h = F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))
    bucket_bits = max(1, math.ceil(math.log2(buckets)) // 4) * 4
    hashed = (df.withColumn("_h", h)
              .withColumn("_b", F.conv(F.substring("_h", 1, bucket_bits // 4), 16, 10).cast("long")))
    counts = {r[0]: r[1] for r in hashed.groupBy(label).count().collect()}
    n = sum(counts.values())
    total = math.ceil(round(test_size * n, 9))
    quotas = _largest_remainder(counts, total) if n else {}
    quota_df = spark.createDataFrame([(k, int(v)) for k, v in quotas.items()],
                                     T.StructType([df.schema[label], T.StructField("_quota", T.LongType())]))
    hist = hashed.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.partitionBy(label).orderBy("_b")
    cum = (hist.join(F.broadcast(quota_df), label)
           .withColumn("_after", F.sum("_cnt").over(w.rowsBetween(Window.unboundedPreceding, 0)))
           .withColumn("_before", F.col("_after") - F.col("_cnt")))
    cut = (cum.where((F.col("_before") < F.col("_quota")) & (F.col("_after") >= F.col("_quota")))
           .select(label, F.col("_b").alias("_cut"), (F.col("_quota") - F.col("_before")).alias("_need")))
    j = hashed.join(F.broadcast(cut), label, "left")
    at_cut = F.col("_b") == F.col("_cut")
    # Only rows in a class's cut bucket (about n / buckets of them) need ranking.
    away = (j.where(~at_cut | F.col("_cut").isNull())
            .withColumn("split", F.when(F.col("_b") < F.col("_cut"), "test").otherwise("train")))
    within = Window.partitionBy(label).orderBy("_h", id_col)
    near = (j.where(at_cut)
            .withColumn("split", F.when(F.row_number().over(within) <= F.col("_need"), "test")
                        .otherwise("train")))
    return away.unionByName(near).drop("_h", "_b", "_cut", "_need")


# ---------------------------------------------------------------- exact medians

def unpivot(df: DataFrame, features: list[str], id_col: str | None = None) -> DataFrame:
    """``[id,] feature, value`` rows; NaN counts as missing (NULL)."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"),
                 F.nanvl(F.col(f).cast("double"), F.lit(None).cast("double")).alias("value"))
        for f in features]))
    keep = [id_col] if id_col else []
    return df.select(*keep, pairs.alias("_p")).select(*keep, "_p.feature", "_p.value")


def exact_medians(long: DataFrame) -> DataFrame:
    """Exact median per ``feature`` of ``value`` (middle value, or mean of the two).

    Returns ``feature, median`` for features with at least one value.  Two
    approximate quantiles close to the middle enclose the median; values below
    them are only counted, and the distinct values between them are ranked.  The
    enclosed share shrinks as the data grows, so that about ``MEDIAN_ROWS`` values
    of a feature are ranked in one task at any size.
    """
    vals = long.where(F.col("value").isNotNull())
    most = vals.groupBy("feature").count().agg(F.max("count")).first()[0] or 1
    margin = min(0.25, MEDIAN_ROWS / most)
    bounds = (vals.groupBy("feature")
              .agg(F.count(F.lit(1)).alias("_n"),
                   F.percentile_approx("value", [0.5 - margin, 0.5 + margin], math.ceil(10 / margin) + 10_000)
                   .alias("_q"))
              .select("feature", "_n", F.col("_q")[0].alias("_lo"), F.col("_q")[1].alias("_hi")))
    near = vals.join(F.broadcast(bounds), "feature").where(F.col("value") <= F.col("_hi"))
    below = F.col("value") < F.col("_lo")
    counts = (near.groupBy("feature", F.when(~below, F.col("value")).alias("value"))
              .agg(F.first("_n").alias("_n"), F.count(F.lit(1)).alias("_c")))
    upto = (Window.partitionBy("feature").orderBy(F.col("value").asc_nulls_first())
            .rowsBetween(Window.unboundedPreceding, 0))
    ranked = counts.withColumn("_upto", F.sum("_c").over(upto))
    middle = ranked.withColumn("_k", F.explode(F.array(F.floor((F.col("_n") + 1) / 2),
                                                       F.floor((F.col("_n") + 2) / 2))))
    return (middle.where((F.col("_upto") >= F.col("_k")) & (F.col("_upto") - F.col("_c") < F.col("_k")))
            .groupBy("feature").agg(F.avg("value").alias("median")))


# ---------------------------------------------------------------- numeric statistics

def as_dict(stats, *value_cols: str) -> dict:
    """A fitted statistics table (one row per feature) as ``{feature: value}``.

    With several value columns the values are tuples.  The table has one row
    per feature, so collecting it is bounded by the number of features.
    """
    if isinstance(stats, dict):
        return stats
    rows = stats.collect()
    if len(value_cols) == 1:
        return {r["feature"]: r[value_cols[0]] for r in rows}
    return {r["feature"]: tuple(r[c] for c in value_cols) for r in rows}


def fit_medians(train: DataFrame, features=NUMERIC_FEATURES) -> DataFrame:
    """Training median per numeric feature (features without a value are absent)."""
    return exact_medians(unpivot(train, list(features)))


def impute_median(df: DataFrame, medians: DataFrame, id_col: str = "Encounter_Id",
                  features=NUMERIC_FEATURES) -> DataFrame:
    """``id_col`` and each feature as a double with NULL/NaN replaced by its median.

    Features without a training median are left out of the output.
    """
    known = as_dict(medians, "median")
    cols = [F.coalesce(F.nanvl(F.col(f).cast("double"), F.lit(None).cast("double")),
                       F.lit(known[f])).alias(f) for f in features if f in known]
    return df.select(id_col, *cols)


def fit_scaling(train_imputed: DataFrame, features: list[str]) -> DataFrame:
    """Training mean and population deviation per feature (a zero deviation becomes 1)."""
    long = unpivot(train_imputed, features)
    return long.groupBy("feature").agg(
        F.avg("value").alias("mean"),
        F.when(F.stddev_pop("value") > 0, F.stddev_pop("value")).otherwise(F.lit(1.0)).alias("scale"))


def standard_scale(df: DataFrame, scaling: DataFrame, id_col: str = "Encounter_Id") -> DataFrame:
    """``(value - mean) / scale`` per feature, using the fitted statistics."""
    stats = as_dict(scaling, "mean", "scale")
    feats = [c for c in df.columns if c in stats]
    return df.select(id_col, *[((F.col(f) - F.lit(stats[f][0])) / F.lit(stats[f][1])).alias(f)
                               for f in feats])


# ---------------------------------------------------------------- categorical statistics

def unpivot_text(df: DataFrame, features: list[str], id_col: str | None = None) -> DataFrame:
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value"))
                                for f in features]))
    keep = [id_col] if id_col else []
    return df.select(*keep, pairs.alias("_p")).select(*keep, "_p.feature", "_p.value")


def fit_modes(train: DataFrame, features=CATEGORICAL_FEATURES) -> DataFrame:
    """Most frequent non-NULL training value per feature; ties go to the smallest value."""
    counts = (unpivot_text(train, list(features)).where(F.col("value").isNotNull())
              .groupBy("feature", "value").agg(F.count(F.lit(1)).alias("_c")))
    return counts.groupBy("feature").agg(
        F.min_by("value", F.struct((-F.col("_c")).alias("c"), F.col("value").alias("v")))
        .alias("mode"))


def impute_most_frequent(df: DataFrame, modes: DataFrame, id_col: str = "Encounter_Id",
                         features=CATEGORICAL_FEATURES) -> DataFrame:
    """``id_col`` and each categorical feature with NULL replaced by its training mode."""
    known = as_dict(modes, "mode")
    return df.select(id_col, *[(F.coalesce(F.col(f), F.lit(known[f])) if f in known else F.col(f))
                               .alias(f) for f in features])


def fit_categories(train_imputed: DataFrame, features=CATEGORICAL_FEATURES) -> DataFrame:
    """Distinct non-NULL training values per feature: ``feature, category``."""
    return (unpivot_text(train_imputed, list(features)).where(F.col("value").isNotNull())
            .select("feature", F.col("value").alias("category")).distinct())


def _expand(rows: DataFrame, categories: DataFrame) -> DataFrame:
    """Pair every row of a feature with every training category of that feature.

    Categories are cut into hash chunks and each row is repeated once per chunk,
    so the work is spread over ``(feature, chunk)`` however many there are.
    """
    chunks = categories.count() // CATEGORY_CHUNK + 1
    cats = categories.withColumn("_chunk", F.pmod(F.xxhash64("category"), F.lit(chunks)))
    reps = rows.withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1)).cast(
        "array<long>")))
    return reps.join(cats, ["feature", "_chunk"]).drop("_chunk")


def one_hot_encode(df: DataFrame, categories: DataFrame, id_col: str = "Encounter_Id",
                   features=CATEGORICAL_FEATURES) -> DataFrame:
    """Long-form indicators: ``id, feature, category, indicator`` (1 on an exact match)."""
    long = unpivot_text(df, list(features), id_col)
    pairs = _expand(long, categories)
    return pairs.select(id_col, "feature", "category",
                        F.when(F.col("value") == F.col("category"), 1).otherwise(0)
                        .cast("int").alias("indicator"))


def slot_table(numeric: list[str], categories: DataFrame,
               categorical=CATEGORICAL_FEATURES) -> DataFrame:
    """Vector slots: numerics first, then one per training category in code-point order.

    Categories are sorted across the cluster and numbered within their partitions;
    only the partitions' sizes reach the driver.
    """
    spark = categories.sparkSession
    checkpoint_dir(spark)
    order = F.array_position(F.array(*map(F.lit, categorical)), F.col("feature"))
    placed = (categories.orderBy(order, "category")
              .select("feature", "category", F.monotonically_increasing_id().alias("_id")).checkpoint()
              .withColumn("_part", F.shiftright("_id", 33)))
    first, starts = len(numeric), []
    for part, n in sorted(map(tuple, placed.groupBy("_part").count().collect())):
        starts.append((part, first))
        first += n
    cats = placed.join(F.broadcast(spark.createDataFrame(starts, "_part long, _first long")), "_part").select(
        (F.col("_first") + F.col("_id").bitwiseAND((1 << 33) - 1)).cast("int").alias("slot"), "feature", "category",
        F.concat_ws("=", "feature", "category").alias("slot_name"))
    rows = [(i, f, None, f) for i, f in enumerate(numeric)]
    return spark.createDataFrame(rows, "slot int, feature string, category string, slot_name string").union(cats)


def assemble_long(scaled: DataFrame, numeric: list[str], indicators: DataFrame,
                  categories: DataFrame, id_col: str = "Encounter_Id") -> DataFrame:
    """The assembled vector in long form: ``id, slot, slot_name, value``.

    Scaled numerics take the first slots, then one slot per training
    category (features in order, categories in code-point order) holding
    the one-hot indicator.
    """
    slots = slot_table(numeric, categories)
    num = unpivot(scaled, numeric, id_col).join(
        F.broadcast(slots.where(F.col("category").isNull()).select("feature", "slot", "slot_name")),
        "feature")
    cat = indicators.join(slots.where(F.col("category").isNotNull()), ["feature", "category"])
    return (num.select(id_col, "slot", "slot_name", "value")
            .unionByName(cat.select(id_col, "slot", "slot_name",
                                    F.col("indicator").cast("double").alias("value"))))


# ---------------------------------------------------------------- weights

def class_weights(train: DataFrame, label: str = LABEL) -> DataFrame:
    """Balanced weights ``n / (2 n_class)`` and boosted weights ``n_neg / n_pos`` (1 for negatives).

    Both are NULL when a class is absent from training.
    """
    counts = {r[0]: r[1] for r in train.groupBy(label).count().collect()}
    n_pos, n_neg = counts.get(1, 0), counts.get(0, 0)
    n = n_pos + n_neg
    if n_pos == 0 or n_neg == 0:
        return train.select("*", F.lit(None).cast("double").alias("balanced_weight"),
                            F.lit(None).cast("double").alias("boosted_weight"))
    pos = F.col(label) == 1
    return train.select(
        "*",
        F.when(pos, F.lit(n / (2 * n_pos))).otherwise(F.lit(n / (2 * n_neg))).alias("balanced_weight"),
        F.when(pos, F.lit(n_neg / n_pos)).otherwise(F.lit(1.0)).alias("boosted_weight"))
