"""Evaluation of binary and string-labelled predictions as DataFrame aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.session import work_path
from postlens.sources.writers import write_table


def binary_metrics(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: tp, fp, fn, tn and accuracy, precision, sensitivity, specificity, f1 (label 1 positive).

    All four counts come from one global aggregate; a zero denominator gives null.
    """
    l = F.col(label)
    p = F.col(prediction)
    counts = pred.agg(
        F.count_if((l == 1) & (p == 1)).alias("tp"),
        F.count_if((l == 0) & (p == 1)).alias("fp"),
        F.count_if((l == 1) & (p == 0)).alias("fn"),
        F.count_if((l == 0) & (p == 0)).alias("tn"),
    )
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    precision = F.try_divide(tp, tp + fp)
    sensitivity = F.try_divide(tp, tp + fn)
    return (
        counts.withColumn("accuracy", F.try_divide(tp + tn, tp + fp + fn + tn))
        .withColumn("precision", precision)
        .withColumn("sensitivity", sensitivity)
        .withColumn("specificity", F.try_divide(tn, tn + fp))
        .withColumn(
            "f1",
            F.try_divide(
                F.lit(2.0) * F.col("precision") * F.col("sensitivity"),
                F.col("precision") + F.col("sensitivity"),
            ),
        )
    )


def roc_auc(pred: DataFrame, label: str = "label", score: str = "prediction") -> DataFrame:
    """One row: area under the ROC curve of ``score`` against ``label`` (1 positive), ties counted half.

    AUC = P(score of a positive > score of a negative) + P(equal) / 2. Rows are
    first reduced to one row per distinct score (two for hard predictions); a
    running sum over those rows gives the negatives ranked below each score.
    Null when either class is absent.
    """
    per_score = pred.groupBy(F.col(score).alias("s")).agg(
        F.count_if(F.col(label) == 1).cast("double").alias("pos"),
        F.count_if(F.col(label) == 0).cast("double").alias("neg"),
    )
    below = F.coalesce(
        F.sum("neg").over(Window.orderBy("s").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0.0),
    )
    terms = per_score.withColumn("_won", F.col("pos") * (below + F.lit(0.5) * F.col("neg")))
    return terms.agg(
        F.try_divide(F.sum("_won"), F.sum("pos") * F.sum("neg")).alias("auc")
    )


def confusion_matrix(pred: DataFrame, classes, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row per (label, prediction) pair of ``classes``, zero cells included, with overall accuracy.

    Counts come from one global aggregate of conditional counts, unpivoted into
    the grid, so there is no grouping shuffle and no empty cell is lost.
    """
    cells = [(a, b) for a in classes for b in classes]
    aggs = [
        F.count_if((F.col(label) == a) & (F.col(prediction) == b)).alias(f"c{i}")
        for i, (a, b) in enumerate(cells)
    ]
    wide = pred.agg(*aggs, F.count(F.lit(1)).alias("_all"))
    stack = ", ".join(f"'{a}', '{b}', c{i}" for i, (a, b) in enumerate(cells))
    long = wide.selectExpr(f"stack({len(cells)}, {stack}) AS (label, prediction, count)", "_all")
    correct = F.sum(F.when(F.col("label") == F.col("prediction"), F.col("count")).otherwise(0)).over(
        Window.partitionBy()
    )
    return long.withColumn("accuracy", F.try_divide(correct.cast("double"), F.col("_all").cast("double"))).drop("_all")


def rank_separation(values: DataFrame) -> DataFrame:
    """Medians and separation of two classes from ``values(name, value, positive)``, for each name.

    ``separation`` is the share of all pairs of a positive and another row in which the
    positive one has the larger value, equal values counting half; it is null without rows of
    either class. ``positive_median`` and ``other_median`` are exact, and null without rows of
    their class. Null values are left out.

    Rows are counted by value first, then sorted over the cluster. Each part of the order adds
    up its own counts, and only the parts' totals are added up across parts, so no task holds a
    whole name.
    """
    counts = (
        values.where(F.col("value").isNotNull() & F.col("positive").isNotNull())
        .groupBy("name", F.col("value").cast("double").alias("value"))
        .agg(F.count_if("positive").alias("positives"), F.count_if(~F.col("positive")).alias("others"))
        .orderBy("name", "value")
        .withColumn("part", F.spark_partition_id())
    )
    counts = write_table(counts, work_path(values.sparkSession, "value_counts"))
    classes = ("positives", "others")
    earlier = Window.partitionBy("name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy("name")
    parts = counts.groupBy("name", "part").agg(*(F.sum(c).alias(c) for c in classes)).select(
        "name", "part",
        *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_earlier") for c in classes),
        *(F.sum(c).over(everywhere).alias(f"{c}_all") for c in classes),
    )
    running = Window.partitionBy("name", "part").orderBy("value")
    ranked = counts.join(parts, ["name", "part"]).select(
        "*", *((F.col(f"{c}_earlier") + F.sum(c).over(running)).alias(f"{c}_upto") for c in classes)
    )

    def median(c: str) -> Column:
        """Mean of the two middle rows' values; both are the same row of an odd number."""
        def at(rank: Column) -> Column:
            return F.max(F.when((F.col(f"{c}_upto") >= rank) & (F.col(f"{c}_upto") - F.col(c) < rank), F.col("value")))

        return (at(F.floor((F.col(f"{c}_all") + 1) / 2)) + at(F.floor(F.col(f"{c}_all") / 2) + 1)) / 2

    larger = F.col("positives").cast("double") * (F.col("others_upto") - F.col("others") / 2)
    pairs = F.first("positives_all").cast("double") * F.first("others_all")
    return ranked.groupBy("name").agg(
        median("positives").alias("positive_median"), median("others").alias("other_median"),
        F.try_divide(F.sum(larger), pairs).alias("separation"),
    )
