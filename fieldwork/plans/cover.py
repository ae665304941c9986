"""Forest-cover jobs: validate lines, split, fit and evaluate trees and forests.

Every function of ``(spark, data_dir)`` reads ``cover_lines`` from the data
folder and returns a DataFrame; side outputs (quarantine, models, metrics)
go below the shared folder of :func:`fieldwork.runtime.shared_root` unless an
``out_dir`` is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldwork.functions.numeric import number_list_pattern
from fieldwork.operators import classify as C
from fieldwork.operators import features as FT
from fieldwork.operators.forest import TreeModel
from fieldwork.operators.sampling import random_split
from fieldwork.runtime import cut_lineage, new_output_dir
from fieldwork.sources.lines import (
    cover_vectors,
    distinct_lines,
    malformed,
    parse_cover,
    read_table,
)

SEED = 42
RAW_WIDTH = 54
COLLAPSED_WIDTH = 12
CATEGORICAL_GRID = C.grid(["gini", "entropy"], [10, 20, 30], [40, 300])


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cover_lines", key="line_id")


def elevation_band_prediction(features: str = "features") -> F.Column:
    """A fixed stand-in classifier on elevation (field 0), for checking metrics."""
    e = F.col(features)[0]
    return (
        F.when(e < 2450, 3).when(e < 2800, 2).when(e < 3150, 1).when(e < 3350, 0).otherwise(6)
    ).cast("double")


# ----------------------------------------------------------------- preparation


def labeled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed cover lines as 54 features and a 0-based label."""
    return FT.labeled_points(cover_vectors(_lines(spark, data_dir)))


def collapse_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """12 features per line: ten numbers, wilderness code, soil code."""
    return FT.collapse_one_hot(cover_vectors(_lines(spark, data_dir), check_cover_type=False))


def parse_cover_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """55-number vectors of well-formed lines; malformed lines are quarantined."""
    out_dir = out_dir or new_output_dir(spark, "parse_cover_lines")
    parsed = parse_cover(distinct_lines(_lines(spark, data_dir)), check_cover_type=False)
    malformed(parsed, "cover_lines").write.parquet(f"{out_dir}/quarantine")
    return parsed.where(F.col("reason").isNull()).select("line_id", "values")


def random_split_lines(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Every distinct line_id with its train / validation / test part."""
    ids = _lines(spark, data_dir).select("line_id").distinct()
    return random_split(ids, seed)


def cover_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share per cover class over the well-formed lines."""
    points = labeled_points(spark, data_dir)
    counts = points.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(_whole())
    return counts.select("label", "rows", (F.col("rows") / total).alias("share"))


def _whole():
    # the window spans the grouped result: at most one row per class
    return Window.partitionBy(F.lit(0))


# ------------------------------------------------------------- stand-in metrics


def _stand_in_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels and predictions; copies are removed last, so that no features are shuffled."""
    parsed = parse_cover(_lines(spark, data_dir)).where(F.col("reason").isNull())
    return FT.labeled_points(parsed).select(
        "line_id", "label", elevation_band_prediction().alias("prediction")).distinct()


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.confusion_matrix(_stand_in_scored(spark, data_dir))


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.accuracy(_stand_in_scored(spark, data_dir))


def class_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.class_precision_recall(_stand_in_scored(spark, data_dir))


# ------------------------------------------------------------------- examples


def split_examples(spark: SparkSession, data_dir: str, collapsed: bool,
                   out_dir: str | None = None, seed: int = SEED) -> DataFrame:
    """Well-formed, split, vectorised examples, written once to the checkpoint.

    With ``collapsed`` the 12-feature layout is used with features 10 and 11
    declared categorical, and rows with a missing hot bit are quarantined.
    """
    parsed = parse_cover(distinct_lines(_lines(spark, data_dir)))
    if collapsed:
        hot = F.exists(F.slice("values", 11, 4), lambda v: v == 1) & F.exists(F.slice("values", 15, 40), lambda v: v == 1)
        parsed = parsed.withColumn("reason", F.when(F.col("reason").isNull() & ~hot, "one-hot block has no 1").otherwise(
            F.col("reason")))
    parsed = _parsed_once(parsed, spread=bool(out_dir))
    if out_dir:
        malformed(parsed, "cover_lines").write.mode("append").parquet(f"{out_dir}/quarantine")
    good = parsed.where(F.col("reason").isNull()).select("line_id", "values")
    if collapsed:
        rows = FT.collapse_one_hot(good)
        examples = C.as_examples(rows, COLLAPSED_WIDTH, categorical=C.COVER_CATEGORIES)
    else:
        rows = FT.labeled_points(good)
        examples = C.as_examples(rows, RAW_WIDTH)
    return cut_lineage(random_split(examples, seed))


def _parsed_once(parsed: DataFrame, spread: bool = True) -> DataFrame:
    """``parsed`` written and read back, with the line where it has a ``reason``.

    Otherwise each filter on ``reason`` moves below the parse and repeats it,
    once for every place where the filter mentions ``values``.
    """
    return cut_lineage(parsed.select("line_id", "values", "reason", F.when(
        F.col("reason").isNotNull(), F.col("line")).alias("line")), spread=spread)


def _part(examples: DataFrame, name: str) -> DataFrame:
    return examples.where(F.col("split") == name)


def train_decision_tree(spark: SparkSession, data_dir: str, impurity: str = "gini",
                        max_depth: int = 4, max_bins: int = 100,
                        out_dir: str | None = None) -> DataFrame:
    """Fit the base 54-feature tree on the train split; one summary row."""
    out_dir = out_dir or new_output_dir(spark, "train_decision_tree")
    train = _part(split_examples(spark, data_dir, collapsed=False), "train")
    model = C.train_tree(train, impurity, max_depth, max_bins, SEED)
    model.write().save(f"{out_dir}/tree")
    row = C.tree_summary(model, impurity, max_depth, max_bins, train.count())
    return spark.createDataFrame([row], C.TREE_SUMMARY_SCHEMA)


def train_categorical_tree(spark: SparkSession, data_dir: str, impurity: str = "gini",
                           max_depth: int = 4, max_bins: int = 100,
                           out_dir: str | None = None) -> DataFrame:
    """Fit a tree on the collapsed layout with two categorical features.

    ``max_bins`` must cover the 40 soil types.
    """
    if max_bins < 40:
        raise ValueError(f"max_bins is {max_bins}, but a feature has 40 categories")
    out_dir = out_dir or new_output_dir(spark, "train_categorical_tree")
    examples = split_examples(spark, data_dir, collapsed=True, out_dir=out_dir)
    train = _part(examples, "train")
    model = C.train_tree(train, impurity, max_depth, max_bins, SEED)
    model.write().save(f"{out_dir}/tree")
    row = C.tree_summary(model, impurity, max_depth, max_bins, train.count())
    return spark.createDataFrame([row], C.TREE_SUMMARY_SCHEMA)


def train_random_forest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        trees: int = 20, max_depth: int = 30, max_bins: int = 300) -> DataFrame:
    """Fit the 20-tree entropy forest on the collapsed train split; one summary row."""
    out_dir = out_dir or new_output_dir(spark, "train_random_forest")
    examples = split_examples(spark, data_dir, collapsed=True, out_dir=out_dir)
    train = _part(examples, "train")
    model = C.train_forest(train, trees=trees, max_depth=max_depth, max_bins=max_bins, seed=SEED)
    model.write().save(f"{out_dir}/forest")
    return spark.createDataFrame(
        [(trees, max_depth, max_bins, train.count(), int(model.totalNumNodes))],
        "trees int, max_depth int, max_bins int, train_rows bigint, total_nodes bigint",
    )


def predict_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation rows scored by the base tree; labels and predictions 0-based."""
    examples = split_examples(spark, data_dir, collapsed=False)
    model = C.train_tree(_part(examples, "train"), seed=SEED)
    return C.predict(model, _part(examples, "validation"))


def tree_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation accuracy of the 8-point 54-feature tree grid."""
    examples = split_examples(spark, data_dir, collapsed=False)
    points = C.grid(["gini", "entropy"], [1, 20], [10, 300])
    return C.grid_scores(examples, ["validation"], points, SEED).select(
        "impurity", "max_depth", "max_bins",
        F.col("rows").alias("validation_rows"),
        F.col("accuracy").alias("validation_accuracy"),
    )


def _overfit_scores(examples: DataFrame) -> DataFrame:
    scores = C.grid_scores(examples, ["train", "validation"], CATEGORICAL_GRID, SEED)
    keys = ["impurity", "max_depth", "max_bins"]
    return scores.groupBy(*keys).agg(
        F.max(F.when(F.col("set") == "train", F.col("accuracy"))).alias("train_accuracy"),
        F.max(F.when(F.col("set") == "validation", F.col("accuracy"))).alias("validation_accuracy"),
    )


def tree_overfit_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Training and validation accuracy of the 12-point categorical tree grid.

    Lines that are malformed or have no category go to ``out_dir``'s quarantine.
    """
    out_dir = out_dir or new_output_dir(spark, "tree_overfit_report")
    scores = _overfit_scores(split_examples(spark, data_dir, collapsed=True, out_dir=out_dir))
    return scores.withColumn("gap", F.col("train_accuracy") - F.col("validation_accuracy"))


def forest_validation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision and recall of the forest on the validation split."""
    examples = split_examples(spark, data_dir, collapsed=True)
    model = C.train_forest(_part(examples, "train"), seed=SEED)
    return C.class_precision_recall(C.predict(model, _part(examples, "validation")))


# ------------------------------------------------------------------- whole jobs

def _best_first():
    """Validation accuracy descending, then the parameters ascending."""
    return [F.desc("validation_accuracy"), F.asc("impurity"), F.asc("max_depth"), F.asc("max_bins")]


def cover_tree_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate, split 80/10/10, fit and evaluate the base tree, rank the 8-point grid.

    Side outputs below ``out_dir``: quarantine, the base tree, its validation
    confusion matrix, per-class precision/recall and accuracy.
    """
    out_dir = out_dir or new_output_dir(spark, "cover_tree_job")
    examples = split_examples(spark, data_dir, collapsed=False, out_dir=out_dir)
    train, validation = _part(examples, "train"), _part(examples, "validation")
    base = C.train_tree(train, "gini", 4, 100, SEED)
    base.write().save(f"{out_dir}/base_tree")
    scored = C.predict(base, validation)
    C.confusion_matrix(scored).write.parquet(f"{out_dir}/validation_confusion")
    C.class_precision_recall(scored).write.parquet(f"{out_dir}/validation_precision_recall")
    C.accuracy(scored).write.parquet(f"{out_dir}/validation_accuracy")
    points = C.grid(["gini", "entropy"], [1, 20], [10, 300])
    return C.grid_scores(examples, ["validation"], points, SEED).select(
        "impurity", "max_depth", "max_bins", F.col("accuracy").alias("validation_accuracy")
    ).orderBy(*_best_first())


def cover_categorical_tree_job(spark: SparkSession, data_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Collapse one-hot blocks, fit the 12-point categorical grid, report both accuracies."""
    out_dir = out_dir or new_output_dir(spark, "cover_categorical_tree_job")
    examples = split_examples(spark, data_dir, collapsed=True, out_dir=out_dir)
    return _overfit_scores(examples).orderBy(*_best_first())


def rank_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The categorical grid's results ranked by validation accuracy, winner marked."""
    results = cover_categorical_tree_job(spark, data_dir)
    ranked = C.rank_results(results)
    return ranked.select(
        "rank", "impurity", "max_depth", "max_bins", "train_accuracy",
        "validation_accuracy", "winner",
    )


def cover_forest_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the forest on the train split and score every well-formed line."""
    out_dir = out_dir or new_output_dir(spark, "cover_forest_job")
    examples = split_examples(spark, data_dir, collapsed=True, out_dir=out_dir)
    model = C.train_forest(_part(examples, "train"), seed=SEED)
    model.write().save(f"{out_dir}/forest")
    return C.predict(model, examples, keep=("line_id", "split", "label"))


def cover_final_model_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Refit the best categorical tree on train and validation rows; judge it once on the test rows.

    Side outputs below ``out_dir``: quarantine, the final tree, and its
    confusion matrix and per-class precision and recall on the test rows.
    """
    out_dir = out_dir or new_output_dir(spark, "cover_final_model_job")
    examples = split_examples(spark, data_dir, collapsed=True, out_dir=out_dir)
    scores = C.grid_scores(examples, ["validation"], CATEGORICAL_GRID, SEED)
    best = scores.withColumnRenamed("accuracy", "validation_accuracy").orderBy(*_best_first()).first()
    fit = examples.where("split != 'test'")
    model = C.train_tree(fit, best["impurity"], best["max_depth"], best["max_bins"], SEED)
    model.write().save(f"{out_dir}/tree")
    scored = C.predict(model, _part(examples, "test"))
    C.confusion_matrix(scored).write.parquet(f"{out_dir}/test_confusion")
    C.class_precision_recall(scored).write.parquet(f"{out_dir}/test_precision_recall")
    return C.accuracy(scored).select(
        F.lit(best["impurity"]).alias("impurity"), F.lit(best["max_depth"]).cast("int").alias("max_depth"),
        F.lit(best["max_bins"]).cast("int").alias("max_bins"),
        F.lit(best["validation_accuracy"]).alias("validation_accuracy"), F.lit(fit.count()).cast("long").alias("fit_rows"),
        F.col("rows").alias("test_rows"), F.col("accuracy").alias("test_accuracy"))


def cover_feature_importance_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Which site measurements the cover forest relies on, the most important first.

    The forest is fitted once on the train rows. A feature's importance is what
    the accuracy on the test rows loses when its values are shuffled among
    them. Lines that are malformed or have no category go to quarantine.
    """
    out_dir = out_dir or new_output_dir(spark, "cover_feature_importance_job")
    examples = split_examples(spark, data_dir, collapsed=True, out_dir=out_dir)
    model = C.train_forest(_part(examples, "train"), seed=SEED)
    return C.permutation_importance(model, _part(examples, "test"), COLLAPSED_WIDTH, SEED).orderBy(
        F.desc("importance"), "feature")


def score_lines(lines: DataFrame, forest: str, out_dir: str) -> DataFrame:
    """Cover class (0-6) of unlabelled survey lines, by the forest saved in folder ``forest``.

    A line has the 54 numbers of a labelled one without its cover type. Lines
    that cannot be scored go to ``out_dir``'s quarantine.
    """
    model = TreeModel(lines.sparkSession, forest)
    if model.numFeatures != COLLAPSED_WIDTH:
        raise ValueError(f"the forest takes {model.numFeatures} features instead of {COLLAPSED_WIDTH}")
    numbers = F.when(F.col("line").rlike(number_list_pattern(RAW_WIDTH)), F.split("line", ",", -1).cast("array<double>"))
    # the place of the cover type stays empty
    read = distinct_lines(lines.select("line_id", "line")).withColumn(
        "values", F.concat(numbers, F.array(F.lit(None).cast("double"))))
    hot = F.exists(F.slice("values", 11, 4), lambda v: v == 1) & F.exists(F.slice("values", 15, 40), lambda v: v == 1)
    checked = _parsed_once(read.withColumn("reason", F.when(F.col("values").isNull(), "expected 54 decimal numbers").when(
        ~hot, "one-hot block has no 1")))
    malformed(checked, "cover_lines").write.parquet(f"{out_dir}/quarantine")
    rows = FT.collapse_one_hot(checked.where(F.col("reason").isNull()).select("line_id", "values"))
    return C.predict(model, C.as_examples(rows, COLLAPSED_WIDTH, categorical=C.COVER_CATEGORIES), keep=("line_id",))


# ------------------------------------------------------------ reference SQL
# DuckDB statements over the raw table (registered as a view under its name)
# stating what the queries above return; tests compare the two.

_COVER_VALUES_SQL = f"""
WITH d AS (SELECT line_id, any_value(line) AS line FROM cover_lines GROUP BY line_id)
SELECT line_id, list_transform(string_split(line, ','), lambda x: TRY_CAST(trim(x) AS DOUBLE)) AS v
FROM d WHERE regexp_full_match(line, '{number_list_pattern(55)}')
"""

PARSED_COVER_LINES_SQL = f"SELECT line_id, v AS \"values\" FROM ({_COVER_VALUES_SQL})"

LABELED_POINTS_SQL = f"""
SELECT line_id, v[55] - 1 AS label, v[1:54] AS features
FROM ({_COVER_VALUES_SQL}) WHERE v[55] IN (1, 2, 3, 4, 5, 6, 7)
"""

COLLAPSED_ONE_HOT_SQL = f"""
SELECT line_id, v[55] - 1 AS label,
       v[1:10] || [CAST(coalesce(list_position(v[11:14], 1.0), 0) - 1 AS DOUBLE),
                   CAST(coalesce(list_position(v[15:54], 1.0), 0) - 1 AS DOUBLE)] AS features
FROM ({_COVER_VALUES_SQL})
"""

_STAND_IN_SCORED_SQL = f"""
SELECT line_id, CAST(label AS INTEGER) AS label,
       CASE WHEN features[1] < 2450 THEN 3 WHEN features[1] < 2800 THEN 2
            WHEN features[1] < 3150 THEN 1 WHEN features[1] < 3350 THEN 0 ELSE 6 END AS prediction
FROM ({LABELED_POINTS_SQL})
"""

CONFUSION_MATRIX_SQL = f"""
WITH s AS ({_STAND_IN_SCORED_SQL}),
     c AS (SELECT label, prediction, count(*) AS n FROM s GROUP BY ALL),
     g AS (SELECT CAST(a.range AS INTEGER) AS label, CAST(b.range AS INTEGER) AS prediction
           FROM range(7) a, range(7) b)
SELECT g.label, g.prediction, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM g LEFT JOIN c USING (label, prediction)
"""

ACCURACY_SQL = f"""
SELECT count(*) AS rows, count_if(label = prediction) AS correct,
       count_if(label = prediction) / count(*) AS accuracy
FROM ({_STAND_IN_SCORED_SQL})
"""

CLASS_PRECISION_RECALL_SQL = f"""
WITH s AS ({_STAND_IN_SCORED_SQL}),
     k AS (SELECT CAST(range AS INTEGER) AS class FROM range(7)),
     t AS (SELECT k.class,
                  count_if(s.label = k.class AND s.prediction = k.class) AS tp,
                  count_if(s.prediction = k.class) AS predicted,
                  count_if(s.label = k.class) AS actual
           FROM k, s GROUP BY k.class)
SELECT class, tp, predicted, actual,
       CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS precision,
       CASE WHEN actual = 0 THEN 0.0 ELSE tp / actual END AS recall
FROM t
"""

COVER_CLASS_BALANCE_SQL = f"""
WITH p AS ({LABELED_POINTS_SQL})
SELECT label, count(*) AS rows, count(*) / (SELECT count(*) FROM p) AS share
FROM p GROUP BY label
"""
