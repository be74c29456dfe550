"""Churn model: gradient-boosted trees with stratified five-fold cross-validation.

Folds are stratified and unshuffled: listing all labels in ascending order,
position j counts toward fold j mod 5, which fixes each label's five fold
sizes; within a label, members in member_id order fill folds 0..4 as
contiguous blocks of those sizes. A member's position within its label comes
from the distributed running count, so fold assignment never gathers the
members in one task.

Each fold's model is learned from the other four folds, and all five grow in the
same passes over the members (``boosting``). Quality figures (AUC by the rank-sum formula,
accuracy, F1) are aggregates over the scored members.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlens.functions.ordering import with_rank_offsets
from brewlens.operators.boosting import Boosted, boost, with_probability
from brewlens.session import checkpoint_dir
from brewlens.sources.ingest import MEMBERS_CTE

FEATURES = ["recency_days", "frequency", "monetary", "tenure_months", "promo_sensitivity"]
FOLDS = 5
MIN_MEMBERS = 50
TREES = 120
DEPTH = 3
LEARNING_RATE = 0.1
SCORES = "member_id bigint, fold int, churn int, proba double, pred int"
WATCHLIST = "member_id bigint, recency_days int, monetary double, proba double, lapsed int"


def labelled(members: DataFrame) -> DataFrame:
    """Members with churn 0 or 1."""
    return members.where(F.col("churn").isin(0, 1))


def _one_model(members: DataFrame, trees: int) -> Boosted:
    """The model learned from all ``members``."""
    return boost(members.withColumn("fold", F.lit(-1)), FEATURES, 1, trees, DEPTH, LEARNING_RATE)[0]


def fold_sizes(n0: int, n1: int, folds: int = FOLDS) -> dict[int, list[int]]:
    """Per label, the fold sizes given by positions in the sorted label list."""
    def sizes(start: int, count: int) -> list[int]:
        # positions j in [start, start + count) with j mod folds == f
        return [len(range(start + (f - start) % folds, start + count, folds)) for f in range(folds)]
    return {0: sizes(0, n0), 1: sizes(n0, n1)}


def with_folds(members: DataFrame) -> tuple[DataFrame, int]:
    """Labelled members with their fold; returns (frame, number of members)."""
    lab = labelled(members)
    counts = {r["churn"]: r["n"] for r in lab.groupBy("churn").agg(F.count(F.lit(1)).alias("n")).collect()}
    n0, n1 = int(counts.get(0, 0)), int(counts.get(1, 0))
    n = n0 + n1
    if n < MIN_MEMBERS:
        return lab.where(F.lit(False)).withColumn("fold", F.lit(0)), n
    ranked, _ = with_rank_offsets(lab, ["churn", "member_id"], name="pos")
    within = F.col("pos") - F.when(F.col("churn") == 1, F.lit(n0)).otherwise(F.lit(0))
    sizes = fold_sizes(n0, n1)
    fold = None
    for label in (0, 1):
        bound, expr = 0, None
        for f, size in enumerate(sizes[label]):
            bound += size
            expr = F.when(within < bound, f) if expr is None else expr.when(within < bound, f)
        expr = expr.otherwise(FOLDS - 1)
        fold = F.when(F.col("churn") == label, expr) if fold is None else fold.when(F.col("churn") == label, expr)
    return ranked.withColumn("fold", fold.cast("int")).drop("pos"), n


def cv_scores(members: DataFrame, trees: int = TREES) -> DataFrame:
    """Out-of-fold (member_id, fold, churn, proba, pred) for every labelled member."""
    spark = members.sparkSession
    folded, n = with_folds(members)
    if n < MIN_MEMBERS:
        return spark.createDataFrame([], SCORES)
    models = boost(folded, FEATURES, FOLDS, trees, DEPTH, LEARNING_RATE)
    scored = with_probability(folded.select("member_id", "fold", "churn", *FEATURES), FEATURES, models)
    return scored.select(
        "member_id", "fold", F.col("churn").cast("int").alias("churn"), "proba", (F.col("proba") > 0.5).cast("int").alias("pred")
    ).checkpoint(eager=True)


def cv_metrics(scores: DataFrame) -> DataFrame:
    """AUC, accuracy, F1 (churn 1), baseline accuracy, lift and churn rate.

    AUC is the rank-sum statistic: for each distinct probability, the
    positives there beat the negatives ranked below and tie with half of the
    negatives at the same value. The per-value counts are ordered with the
    distributed running count.
    """
    hist = scores.groupBy("proba").agg(
        F.sum(F.when(F.col("churn") == 1, 1).otherwise(0)).alias("pos"),
        F.sum(F.when(F.col("churn") == 0, 1).otherwise(0)).alias("neg"),
    )
    ranked, _ = with_rank_offsets(hist, ["proba"], weight="neg", name="neg_below")
    auc_num = ranked.agg(
        F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("u"),
        F.lit(0).alias("_k"),
    )
    base = scores.groupBy().agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("churn").alias("n1"),
        F.sum((F.col("pred") == F.col("churn")).cast("int")).alias("hits"),
        F.sum(((F.col("pred") == 1) & (F.col("churn") == 1)).cast("int")).alias("tp"),
        F.sum(((F.col("pred") == 1) & (F.col("churn") == 0)).cast("int")).alias("fp"),
        F.sum(((F.col("pred") == 0) & (F.col("churn") == 1)).cast("int")).alias("fn"),
        F.lit(0).alias("_k"),
    ).where(F.col("n") > 0)
    n, n1 = F.col("n"), F.col("n1")
    n0 = n - n1
    acc = F.col("hits") / n
    baseline = F.greatest(n1, n0) / n
    out = base.join(auc_num, "_k").select(
        n.cast("bigint").alias("n"),
        F.when((n1 > 0) & (n0 > 0), F.col("u") / (n1 * n0)).alias("auc"),
        acc.alias("accuracy"),
        F.when(2 * F.col("tp") + F.col("fp") + F.col("fn") > 0,
               2 * F.col("tp") / (2 * F.col("tp") + F.col("fp") + F.col("fn"))).otherwise(F.lit(0.0))
        .alias("f1"),
        baseline.alias("baseline_accuracy"),
        ((acc - baseline) * 100).alias("lift_acc"),
        (n1 * 100.0 / n).alias("positive_rate"),
    )
    return out


def curve(scores: DataFrame) -> DataFrame:
    """ROC and precision-recall points: one row for each distinct probability, taken as threshold.

    Members with equal probabilities are contacted together. Running counts over the distinct
    probabilities give the numbers above each threshold.
    """
    found = scores.groupBy("proba").agg(F.count(F.lit(1)).alias("members"), F.sum("churn").cast("bigint").alias("churned"))
    highest_first = [F.desc("proba")]
    ranked, members = with_rank_offsets(found, highest_first, weight="members", name="members_above")
    ranked, churned = with_rank_offsets(ranked, highest_first, weight="churned", name="churned_above")
    contacted, hits = F.col("members_above") + F.col("members"), F.col("churned_above") + F.col("churned")
    return ranked.select(F.col("proba").alias("threshold"), contacted.alias("contacted"), hits.alias("hits")).select(
        "*", (F.col("hits") / F.col("contacted")).alias("precision"),
        F.try_divide(F.col("hits").cast("double"), F.lit(float(churned))).alias("recall"),
        F.try_divide((F.col("contacted") - F.col("hits")).cast("double"), F.lit(float(members - churned))).alias("fpr"),
    )


def importance(members: DataFrame, trees: int = TREES) -> DataFrame:
    """Feature importances of one model fitted on all labelled members."""
    spark = members.sparkSession
    checkpoint_dir(spark)
    lab = labelled(members).select("churn", *FEATURES).checkpoint()
    if lab.count() < MIN_MEMBERS:
        return spark.createDataFrame([], "feature string, importance double, rank int")
    gains = _one_model(lab, trees).gains
    imp = (gains / (gains.sum() or 1)).tolist()
    rows = sorted(zip(FEATURES, imp), key=lambda t: (-t[1], t[0]))
    return spark.createDataFrame(
        [(f, float(v), i + 1) for i, (f, v) in enumerate(rows)],
        "feature string, importance double, rank int",
    )


def watchlist(earlier: DataFrame, now: DataFrame, trees: int = TREES) -> DataFrame:
    """Customers of ``now`` with the risk that they lapse, by a model learned from ``earlier`` profiles.

    ``churn`` of both says who placed no order in the time that followed; that
    of ``now`` is only passed on, to check the risks later. No rows below 50 earlier profiles.
    """
    spark = now.sparkSession
    checkpoint_dir(spark)
    learned = earlier.select("churn", *FEATURES).checkpoint()
    if learned.count() < MIN_MEMBERS:
        return spark.createDataFrame([], WATCHLIST)
    scored = with_probability(now.select("member_id", "churn", *FEATURES), FEATURES, [_one_model(learned, trees)])
    return scored.select("member_id", F.col("recency_days").cast("int"), "monetary", "proba", F.col("churn").alias("lapsed"))


def baseline(members: DataFrame) -> DataFrame:
    """Members, churned, churn rate and majority-class accuracy (>= 50 members)."""
    lab = labelled(members)
    r = lab.groupBy().agg(
        F.count(F.lit(1)).alias("n"), F.sum("churn").cast("bigint").alias("churned")
    ).where(F.col("n") >= MIN_MEMBERS)
    return r.select(
        "n", "churned",
        (F.col("churned") * 100.0 / F.col("n")).alias("positive_rate"),
        (F.greatest(F.col("churned"), F.col("n") - F.col("churned")) / F.col("n")).alias("baseline_accuracy"),
    )


# ---------------------------------------------------------------- DuckDB statements of the results

CHURN_BASELINE_SQL = MEMBERS_CTE + (
    ", l AS (SELECT count(*)::BIGINT AS n, sum(churn)::BIGINT AS churned FROM members WHERE churn IN (0, 1)) "
    "SELECT n, churned, churned * 100.0 / n AS positive_rate, greatest(churned, n - churned) / n AS baseline_accuracy "
    "FROM l WHERE n >= 50"
)
