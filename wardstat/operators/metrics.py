"""Binary-classification metrics for risk scores: ROC and precision-recall.

Every metric here depends only on, for each distinct score ``t``, the
numbers of positive and negative rows scoring at least ``t``.  Those running
counts are a global prefix sum in descending score order.  A window without
a partition would send every distinct score through one task, so the prefix
sum runs in two levels:

1. Distinct scores (one row per score, written once to the checkpoint
   folder) are cut into ranges of about equal size at approximate
   quantiles (a bounded list of cut points reaches the driver).
2. Per-range totals (one row per range, so their size is bounded by the
   number of ranges) give each range the counts of all higher ranges; a
   window inside each range adds the rest.

Areas need no ordered pass either: the trapezoid between a point and the
previous (higher) threshold is computable from the point's own running
counts minus its own counts.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstat.session import checkpoint_dir

# Distinct scores that one task orders.
SCORES_PER_RANGE = 500_000


def score_counts(scored: DataFrame, score: str = "score", label: str = "label",
                 per_range: int = SCORES_PER_RANGE) -> DataFrame:
    """Per distinct score: ``threshold, pos, neg, tp, fp, P, N``.

    ``tp`` and ``fp`` count positive and negative rows scoring at least the
    threshold; ``P`` and ``N`` are the class totals.  Rows with a NULL score
    or label are ignored.
    """
    distinct = (scored.where(F.col(score).isNotNull() & F.col(label).isNotNull())
                .groupBy(F.col(score).cast("double").alias("threshold"))
                .agg(F.count_if(F.col(label) == 1).alias("pos"),
                     F.count_if(F.col(label) != 1).alias("neg")))
    checkpoint_dir(scored.sparkSession)
    distinct = distinct.checkpoint()
    ranges = distinct.count() // per_range + 2
    probs = [i / ranges for i in range(1, ranges)]
    cuts = sorted(set(c for c in distinct.stat.approxQuantile("threshold", probs, 0.25 / ranges)
                      if c is not None))
    bucketizer = Bucketizer(splits=[float("-inf")] + (cuts or [0.0]) + [float("inf")],
                            inputCol="threshold", outputCol="_range", handleInvalid="keep")
    ranged = bucketizer.transform(distinct)
    totals = ranged.groupBy("_range").agg(F.sum("pos").alias("_rp"), F.sum("neg").alias("_rn"))
    higher = Window.orderBy(F.col("_range").desc()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    offsets = totals.select(
        "_range",
        F.coalesce(F.sum("_rp").over(higher), F.lit(0)).alias("_above_p"),
        F.coalesce(F.sum("_rn").over(higher), F.lit(0)).alias("_above_n"),
        F.sum("_rp").over(everything).alias("P"),
        F.sum("_rn").over(everything).alias("N"))
    within = (Window.partitionBy("_range").orderBy(F.col("threshold").desc())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (ranged.join(F.broadcast(offsets), "_range")
            .select("threshold", "pos", "neg",
                    (F.sum("pos").over(within) + F.col("_above_p")).alias("tp"),
                    (F.sum("neg").over(within) + F.col("_above_n")).alias("fp"),
                    "P", "N"))


def _ratio(num, den):
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def roc_curve(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """One ROC point per distinct score: ``threshold, fpr, tpr`` (NULL rate if a class is absent)."""
    c = score_counts(scored, score, label)
    return c.select("threshold", _ratio(F.col("fp"), F.col("N")).alias("fpr"),
                    _ratio(F.col("tp"), F.col("P")).alias("tpr"))


def roc_auc(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Probability that a positive outscores a negative, ties counting one half.

    Each distinct score contributes ``pos * (negatives below it + neg / 2)``;
    the sum is exact in integers before the final division.
    """
    c = score_counts(scored, score, label)
    twice_wins = (F.col("pos").cast("decimal(38,0)") * (2 * (F.col("N") - F.col("fp")) + F.col("neg")))
    total = c.agg(F.sum(twice_wins).alias("w"), F.max("P").alias("P"), F.max("N").alias("N"))
    return total.select(F.when((F.col("P") > 0) & (F.col("N") > 0),
                               F.col("w").cast("double")
                               / (2.0 * F.col("P").cast("double") * F.col("N").cast("double")))
                        .alias("roc_auc"))


def recall_at_threshold(scored: DataFrame, score: str = "score", label: str = "label",
                        threshold: float = 0.5) -> DataFrame:
    """Recall of the positive class when ``score > threshold`` predicts positive."""
    agg = scored.agg(F.count_if((F.col(label) == 1) & (F.col(score) > threshold)).alias("tp"),
                     F.count_if(F.col(label) == 1).alias("p"))
    return agg.select(F.when(F.col("p") > 0, F.col("tp") / F.col("p")).otherwise(F.lit(0.0))
                      .cast("double").alias("recall"))


def pr_curve(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Precision and recall at each distinct score, plus the point (recall 0, precision 1).

    Thresholds below the highest one that already reaches full recall are
    left out, as in the usual curve construction.
    """
    c = score_counts(scored, score, label)
    # A point is kept while the next higher threshold has not reached full recall.
    kept = c.where((F.col("P") == 0) | (F.col("tp") - F.col("pos") < F.col("P")))
    points = kept.select("threshold",
                         _ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
                         _ratio(F.col("tp"), F.col("P")).alias("recall"))
    start = scored.sparkSession.createDataFrame(
        [(None, 1.0, 0.0)], "threshold double, precision double, recall double")
    return points.unionByName(start)


def pr_auc(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Trapezoidal area under the precision-recall curve (not average precision).

    The segment ending at threshold ``t`` spans recall ``pos / P`` and
    averages the precision at ``t`` with the precision at the next higher
    threshold, whose running counts are ``tp - pos`` and ``fp - neg``
    (precision 1 before the first point).
    """
    c = score_counts(scored, score, label)
    prev_tp = F.col("tp") - F.col("pos")
    prev_all = prev_tp + F.col("fp") - F.col("neg")
    p_here = F.col("tp").cast("double") / (F.col("tp") + F.col("fp")).cast("double")
    p_prev = F.when(prev_all > 0, prev_tp.cast("double") / prev_all.cast("double")).otherwise(1.0)
    segment = F.col("pos").cast("double") * (p_here + p_prev) / 2.0
    total = c.agg(F.sum(segment).alias("s"), F.max("P").alias("P"))
    return total.select(F.when(F.col("P") > 0, F.col("s") / F.col("P").cast("double"))
                        .alias("pr_auc"))


# ---------------------------------------------------------------- reference SQL
# Statements over a relation ``scored(score, label)``.

_COUNTS_SQL = """
counts AS (
    SELECT score AS threshold, count(*) FILTER (WHERE label = 1) AS pos,
           count(*) FILTER (WHERE label <> 1) AS neg
    FROM scored WHERE score IS NOT NULL AND label IS NOT NULL GROUP BY score
),
cum AS (
    SELECT threshold, pos, neg,
           sum(pos) OVER (ORDER BY threshold DESC) AS tp,
           sum(neg) OVER (ORDER BY threshold DESC) AS fp,
           sum(pos) OVER () AS P, sum(neg) OVER () AS N
    FROM counts
)"""

ROC_CURVE_SQL = f"""
WITH {_COUNTS_SQL}
SELECT threshold, CASE WHEN N > 0 THEN fp / N END AS fpr, CASE WHEN P > 0 THEN tp / P END AS tpr
FROM cum
"""

ROC_AUC_SQL = f"""
WITH {_COUNTS_SQL},
pairs AS (SELECT sum(CAST(pos AS HUGEINT) * (2 * (N - fp) + neg)) AS w, max(P) AS P, max(N) AS N
          FROM cum)
SELECT CASE WHEN P > 0 AND N > 0 THEN CAST(w AS DOUBLE) / (2.0 * P * N) END AS roc_auc FROM pairs
"""

RECALL_AT_THRESHOLD_SQL = """
SELECT CASE WHEN count(*) FILTER (WHERE label = 1) > 0
            THEN count(*) FILTER (WHERE label = 1 AND score > 0.5)
                 / count(*) FILTER (WHERE label = 1)
            ELSE 0.0 END AS recall
FROM scored
"""

PR_CURVE_SQL = f"""
WITH {_COUNTS_SQL},
full_recall AS (SELECT max(threshold) AS t FROM cum WHERE P > 0 AND tp = P)
SELECT threshold, tp / (tp + fp) AS precision, CASE WHEN P > 0 THEN tp / P END AS recall
FROM cum, full_recall WHERE full_recall.t IS NULL OR threshold >= full_recall.t
UNION ALL SELECT NULL, 1.0, 0.0
"""

PR_AUC_SQL = f"""
WITH {_COUNTS_SQL},
pts AS (SELECT CASE WHEN P > 0 THEN tp / P END AS r, tp / (tp + fp) AS p, threshold FROM cum
        UNION ALL SELECT 0.0, 1.0, NULL),
ordered AS (SELECT r, p, lag(r) OVER o AS r0, lag(p) OVER o AS p0 FROM pts
            WINDOW o AS (ORDER BY r ASC NULLS FIRST, threshold DESC NULLS FIRST))
SELECT CASE WHEN (SELECT count(*) FROM scored WHERE label = 1) > 0
            THEN sum((r - r0) * (p + p0) / 2) END AS pr_auc FROM ordered
"""
