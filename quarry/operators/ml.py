"""The detention-stay classifier: one-hot features, a small boosted-tree
model, validation ROC AUC and the top feature importances (MLlib)."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


ROWS_PER_TASK = 100_000  # training holds every category of a row as a number


def spread(rows: DataFrame, count: int) -> DataFrame:
    """``rows`` in so many partitions that each has about ``ROWS_PER_TASK`` of the ``count`` at most."""
    return rows if count <= ROWS_PER_TASK else rows.repartition(-(-count // ROWS_PER_TASK))


def feature_importance(rows: DataFrame, columns: list[str], label_col: str = "label", seed: int = 42,
                       train_fraction: float = 0.75, max_iter: int = 3, max_depth: int = 2,
                       top: int = 20) -> DataFrame:
    """Fit gradient-boosted trees on one-hot features (nulls as ``UNK``, no
    category dropped) with a seeded hash split, and report the validation
    ROC AUC with the ``top`` feature importances named ``{column}_{value}``.

    Columns: rank, feature, importance, auc, n_train, n_valid.
    """
    others = [c for c in rows.columns if c not in columns and c != label_col]
    # Values are tagged so that an empty category still gets a non-empty name.
    prepared = rows.select(*others, label_col, *[
        F.concat(F.lit("v:"), F.coalesce(F.col(c).cast("string"), F.lit("UNK"))).alias(c) for c in columns])
    keys = [F.col(c) for c in others]
    bucket = F.pmod(F.xxhash64(F.lit(seed), *keys, *[F.col(c) for c in columns]), F.lit(10000))
    staged = prepared.withColumn("_b", bucket / 10000.0)
    idx = [StringIndexer(inputCol=c, outputCol=f"_i{i}", stringOrderType="alphabetAsc", handleInvalid="keep")
           for i, c in enumerate(columns)]
    enc = OneHotEncoder(inputCols=[f"_i{i}" for i in range(len(columns))],
                        outputCols=[f"_o{i}" for i in range(len(columns))], dropLast=False)
    asm = VectorAssembler(inputCols=[f"_o{i}" for i in range(len(columns))], outputCol="features")
    gbt = GBTClassifier(labelCol=label_col, featuresCol="features", maxIter=max_iter, maxDepth=max_depth, seed=seed)
    staged = staged.select("_b", label_col, *columns)
    train, valid = staged.filter(F.col("_b") < train_fraction), staged.filter(F.col("_b") >= train_fraction)
    n_train, n_valid = train.count(), valid.count()
    train = spread(train, n_train).persist()
    try:
        model = Pipeline(stages=[*idx, enc, asm, gbt]).fit(train)
        auc = BinaryClassificationEvaluator(labelCol=label_col, metricName="areaUnderROC").evaluate(
            model.transform(valid))
        names = []
        for c, si in zip(columns, model.stages[:len(columns)]):
            names += [f"{c}_{lab[2:]}" for lab in si.labels] + [f"{c}__unseen"]
        imp = model.stages[-1].featureImportances.toArray().tolist()
        ranked = sorted(zip(names, imp), key=lambda t: (-t[1], t[0]))[:top]
    finally:
        train.unpersist()
    spark = rows.sparkSession
    data = [(i + 1, n, float(v), float(auc), n_train, n_valid) for i, (n, v) in enumerate(ranked)]
    return spark.createDataFrame(data, "rank int, feature string, importance double, auc double, "
                                       "n_train bigint, n_valid bigint")
