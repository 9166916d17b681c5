"""Tree-model workflow on ``pyspark.ml``: feature vectors, indexers, forests, tuning, scoring.

The pipeline is assemble -> index categorical features -> index labels -> random forest
-> decode the predicted index back to the label string.  Every stage is a stock
``pyspark.ml`` stage, so a fitted model saves and loads without custom code and scores
inside the JVM.  Only model-sized results (label lists, category maps, metric values)
ever reach the driver.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import IndexToString, StringIndexer, StringIndexerModel, VectorAssembler, VectorIndexer
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel, ParamGridBuilder
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from questflow.functions.vectors import probability_of

RAW_FEATURES = "raw_features"
FEATURES = "features"
PREDICTION = "prediction"
PROBABILITY = "probability"
PREDICTED_CLASS = "predicted_class"
PREDICTED_PROBABILITY = "prediction_probability"

# Spark grows trees to at most this depth.
MAX_TREE_DEPTH = 30

# Training rows stay in memory while trees grow.  A row takes so many bytes, and more for each tree;
# a task reads at most about TASK_BYTES of them on each pass.
ROW_BYTES, ROW_TREE_BYTES = 300, 12
TASK_BYTES = 400_000_000


def index_col(label: str) -> str:
    return f"{label}_index"


def complete(features: list[str]) -> Column:
    """True when every feature is non-NULL."""
    cond = F.lit(True)
    for f in features:
        cond = cond & F.col(f).isNotNull()
    return cond


def assembler(features: list[str], out: str = RAW_FEATURES) -> VectorAssembler:
    """Packs the named columns, in order, into one vector; NULLs become NaN (masked later)."""
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="keep")


def assemble(df: DataFrame, features: list[str], out: str = RAW_FEATURES) -> DataFrame:
    """Rows whose features are all present, with the feature vector added."""
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="error").transform(df.where(complete(features)))


def feature_indexer(max_categories: int, inp: str = RAW_FEATURES, out: str = FEATURES) -> VectorIndexer:
    """Features with at most ``max_categories`` distinct values become category indices."""
    return VectorIndexer(inputCol=inp, outputCol=out, maxCategories=max_categories, handleInvalid="keep")


def category_maps(df: DataFrame, features: list[str], max_categories: int) -> list[tuple[str, float, int]]:
    """(feature, value, category index) for each feature the indexer treats as categorical."""
    model = feature_indexer(max_categories).fit(assemble(df, features))
    out = []
    for idx, mapping in model.categoryMaps.items():
        for value, cat in mapping.items():
            out.append((features[idx], float(value), int(cat)))
    return out


def fit_label_indexer(df: DataFrame, label: str) -> StringIndexerModel:
    """Label -> index, most frequent first and ties alphabetical, fitted on ``df``."""
    return StringIndexer(
        inputCol=label, outputCol=index_col(label), stringOrderType="frequencyDesc", handleInvalid="keep"
    ).fit(df)


def label_index_table(df: DataFrame, label: str) -> DataFrame:
    """Each distinct non-NULL label with its count and index (most frequent first).

    The same order ``StringIndexer(stringOrderType='frequencyDesc')`` uses; the window runs
    over one row per label, after aggregation.
    """
    counts = df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("n_rows"))
    order = Window.orderBy(F.col("n_rows").desc(), F.col(label).asc())
    return counts.select(label, "n_rows", (F.row_number().over(order) - 1).cast("double").alias("label_index"))


def forest(
    label: str,
    num_trees: int = 20,
    max_depth: int = 5,
    seed: int = 666,
    subsample: float = 1.0,
    feature_subset: str = "auto",
    features_col: str = FEATURES,
    node_memory_mb: int = 1024,
) -> RandomForestClassifier:
    """A random forest classifier on the indexed label.

    Node ids are cached between levels so deep trees are not re-walked from the root on
    every pass; the cache is checkpointed to the shared checkpoint folder.
    ``node_memory_mb`` bounds the per-task buffer of split statistics: a larger buffer
    splits more nodes per pass over the data, so deep forests need fewer passes.
    """
    check_depth(max_depth)
    return RandomForestClassifier(
        featuresCol=features_col,
        labelCol=index_col(label),
        numTrees=num_trees,
        maxDepth=max_depth,
        seed=seed,
        subsamplingRate=subsample,
        featureSubsetStrategy=feature_subset,
        cacheNodeIds=True,
        checkpointInterval=10,
        maxMemoryInMB=node_memory_mb,
    )


def check_depth(depth: int) -> None:
    if depth > MAX_TREE_DEPTH or depth < 0:
        raise ValueError(f"max_depth {depth} is outside Spark's limit of 0..{MAX_TREE_DEPTH}")


def spread(rows: DataFrame, num_trees: int) -> DataFrame:
    """``rows`` in parts that a task can hold while it grows ``num_trees`` trees.

    Feature rows compress so well that one part of a file can hold many millions of them.  Rows
    that fit one task stay as they are.
    """
    parts = math.ceil(rows.count() * (ROW_BYTES + ROW_TREE_BYTES * num_trees) / TASK_BYTES)
    return rows.repartition(max(parts, rows.sparkSession.sparkContext.defaultParallelism)) if parts > 1 else rows


def build_pipeline(
    features: list[str],
    label_indexer: StringIndexerModel,
    label: str,
    max_categories: int = 20,
    **forest_params,
) -> Pipeline:
    """assemble -> index features -> (fitted) label indexer -> forest -> decode prediction."""
    rf = forest(label, **forest_params)
    decode = IndexToString(inputCol=PREDICTION, outputCol=PREDICTED_CLASS, labels=label_indexer.labels)
    return Pipeline(stages=[assembler(features), feature_indexer(max_categories), label_indexer, rf, decode])


def forest_stage(pipeline: Pipeline | PipelineModel):
    """The forest of a pipeline, found by type rather than by position."""
    stages = pipeline.getStages() if isinstance(pipeline, Pipeline) else pipeline.stages
    for stage in stages:
        if isinstance(stage, RandomForestClassifier) or type(stage).__name__ == "RandomForestClassificationModel":
            return stage
    raise ValueError("pipeline has no random forest stage")


def f1_evaluator(label: str) -> MulticlassClassificationEvaluator:
    """Weighted F-score of the predicted index against the indexed label."""
    return MulticlassClassificationEvaluator(labelCol=index_col(label), predictionCol=PREDICTION, metricName="f1")


def tune(
    pipeline: Pipeline,
    train: DataFrame,
    label: str,
    num_trees: list[int],
    max_depths: list[int],
    fold_col: str = "fold",
    folds: int = 10,
    parallelism: int = 1,
) -> CrossValidatorModel:
    """Cross-validated grid search with folds given per row (by user), then a refit of the best."""
    for d in max_depths:
        check_depth(d)
    rf = forest_stage(pipeline)
    grid = ParamGridBuilder().addGrid(rf.numTrees, list(num_trees)).addGrid(rf.maxDepth, list(max_depths)).build()
    cv = CrossValidator(
        estimator=pipeline,
        estimatorParamMaps=grid,
        evaluator=f1_evaluator(label),
        numFolds=folds,
        foldCol=fold_col,
        parallelism=parallelism,
    )
    return cv.fit(spread(train, max(num_trees)))


def score(model: PipelineModel, df: DataFrame, features: list[str], keep: list[str]) -> DataFrame:
    """``keep`` columns plus predicted index, class and that class's probability per row.

    Rows with a NULL feature keep their ``keep`` columns and get NULL predictions.  The
    label column is not needed (the label indexer is skipped when it is absent).
    """
    inputs = df.select(*dict.fromkeys([*keep, *features]))
    scored = model.transform(inputs)
    ok = complete(features)
    probability = probability_of(PROBABILITY, PREDICTION)
    return scored.select(
        *keep,
        F.when(ok, F.col(PREDICTION)).alias(PREDICTION),
        F.when(ok, F.col(PREDICTED_CLASS)).alias(PREDICTED_CLASS),
        F.when(ok, probability).alias(PREDICTED_PROBABILITY),
    )
