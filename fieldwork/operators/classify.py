"""Decision trees, random forests and their evaluation.

Shallow trees are fitted with ``pyspark.ml``; it keeps statistics of every
feature, bin and class for each node of a level, which deep trees have too
many of, so these and forests are grown by :mod:`fieldwork.operators.forest`.

Feature arrays become ML vectors only at the estimator boundary. Categorical
features are declared through ML attribute metadata on the vector column, and
the label carries nominal metadata so the class count is fixed without an
extra pass over the data. Metrics are single-pass aggregates over scored rows.
"""

from __future__ import annotations

import itertools
import math
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Mapping, Sequence

from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldwork.operators import forest
from fieldwork.operators.ordering import number_rows

VECTOR = "vec"
COVER_CLASSES = 7
# depth up to which pyspark.ml fits a tree
SHALLOW = 10
# collapsed cover layout: feature index -> number of categories
COVER_CATEGORIES = {10: 4, 11: 40}


def feature_metadata(width: int, categorical: Mapping[int, int]) -> dict:
    numeric = [{"idx": i, "name": f"f{i}"} for i in range(width) if i not in categorical]
    nominal = [
        {"idx": i, "name": f"f{i}", "num_vals": int(n)} for i, n in sorted(categorical.items())
    ]
    attrs = {"numeric": numeric}
    if nominal:
        attrs["nominal"] = nominal
    return {"ml_attr": {"attrs": attrs, "num_attrs": width}}


def label_metadata(classes: int) -> dict:
    return {"ml_attr": {"type": "nominal", "num_vals": int(classes), "name": "label"}}


def as_examples(df: DataFrame, width: int, classes: int = COVER_CLASSES,
                categorical: Mapping[int, int] | None = None,
                features: str = "features", label: str = "label") -> DataFrame:
    """Add the ML vector column (with metadata) and tag the label as nominal.

    Every vector must have exactly ``width`` values; any other width raises.
    """
    f = F.col(features)
    vec = F.when(F.size(f) == width, array_to_vector(f)).otherwise(
        F.raise_error(F.format_string("expected %d features, got %d", F.lit(width), F.size(f)))
    )
    return df.withColumn(
        VECTOR, vec.alias(VECTOR, metadata=feature_metadata(width, categorical or {}))
    ).withColumn(label, F.col(label).cast("double").alias(label, metadata=label_metadata(classes)))


def train_tree(examples: DataFrame, impurity: str = "gini", max_depth: int = 4,
               max_bins: int = 100, seed: int = 42,
               label: str = "label") -> DecisionTreeClassificationModel | forest.TreeModel:
    """Multiclass tree on the vector column made by :func:`as_examples`."""
    if max_depth > SHALLOW:
        return forest.fit(examples, VECTOR, label, impurity, max_depth, max_bins, seed)
    est = DecisionTreeClassifier(
        featuresCol=VECTOR, labelCol=label, impurity=impurity,
        maxDepth=max_depth, maxBins=max_bins, seed=seed,
    )
    return est.fit(examples)


def train_forest(examples: DataFrame, trees: int = 20, subset: str = "auto",
                 impurity: str = "entropy", max_depth: int = 30, max_bins: int = 300,
                 seed: int = 42, label: str = "label") -> forest.TreeModel:
    """Random forest; the defaults are 20 trees, entropy, depth 30 and 300 bins.

    ``subset`` is how many features a node tries: all, sqrt, log2, onethird, a
    number, or auto, which is all for a single tree and sqrt for more.
    """
    width = examples.schema[VECTOR].metadata["ml_attr"]["num_attrs"]
    named = {"all": width, "sqrt": math.sqrt(width), "log2": math.log2(width), "onethird": width / 3}
    named["auto"] = named["all" if trees == 1 else "sqrt"]
    tried = named[subset] if subset in named else int(subset) if subset.isdigit() else float(subset) * width
    return forest.fit(examples, VECTOR, label, impurity, max_depth, max_bins, seed, trees,
                      min(width, max(1, math.ceil(tried))))


def tree_summary(model: DecisionTreeClassificationModel, impurity: str, max_depth: int,
                 max_bins: int, train_rows: int) -> dict:
    return {
        "impurity": impurity, "max_depth": int(max_depth), "max_bins": int(max_bins),
        "depth": int(model.depth), "nodes": int(model.numNodes), "train_rows": int(train_rows),
    }


TREE_SUMMARY_SCHEMA = (
    "impurity string, max_depth int, max_bins int, depth int, nodes int, train_rows bigint"
)


def predict(model, examples: DataFrame, keep: Sequence[str] = ("line_id", "label")) -> DataFrame:
    """Score rows, keeping ``keep`` columns; predictions stay 0-based."""
    return model.transform(examples.select(*keep, VECTOR)).select(*keep, "prediction")


# ------------------------------------------------------------------ metrics


def _as_int(c: str) -> Column:
    return F.col(c).cast("int")


def confusion_matrix(scored: DataFrame, classes: int = COVER_CLASSES,
                     label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``(label, prediction, n)`` for every cell of the classes x classes grid.

    Counts are aggregated once (at most ``classes**2`` groups, combined on the
    map side); the grid is generated from a range, so empty cells read 0.
    """
    spark = scored.sparkSession
    counts = scored.groupBy(_as_int(label).alias("label"),
                            _as_int(prediction).alias("prediction")).count()
    grid = spark.range(classes * classes).select(
        (F.col("id") / classes).cast("int").alias("label"),
        (F.col("id") % classes).cast("int").alias("prediction"),
    )
    return grid.join(F.broadcast(counts), ["label", "prediction"], "left").select(
        "label", "prediction", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("n")
    )


def accuracy(scored: DataFrame, label: str = "label",
             prediction: str = "prediction") -> DataFrame:
    """One row: rows, correct, accuracy (share of exact hits, not weighted precision)."""
    hit = (F.col(label) == F.col(prediction)).cast("long")
    return scored.agg(F.count(F.lit(1)).alias("rows"), F.sum(hit).alias("correct")).select(
        "rows",
        F.coalesce(F.col("correct"), F.lit(0)).cast("long").alias("correct"),
        F.try_divide(F.col("correct").cast("double"), F.col("rows")).alias("accuracy"),
    )


def class_precision_recall(scored: DataFrame, classes: int = COVER_CLASSES,
                           label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One-vs-rest tp, predicted, actual, precision and recall per class.

    A single global aggregate with three counters per class; precision or
    recall is 0 when its denominator is 0.
    """
    lab, pre = _as_int(label), _as_int(prediction)
    aggs = []
    for c in range(classes):
        aggs += [
            F.count_if((lab == c) & (pre == c)).alias(f"tp{c}"),
            F.count_if(pre == c).alias(f"p{c}"),
            F.count_if(lab == c).alias(f"a{c}"),
        ]
    wide = scored.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("class"), F.col(f"tp{c}").alias("tp"),
                 F.col(f"p{c}").alias("predicted"), F.col(f"a{c}").alias("actual"))
        for c in range(classes)
    ])
    out = wide.select(F.inline(rows))
    return out.select(
        "class", "tp", "predicted", "actual",
        F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("predicted")), F.lit(0.0))
        .alias("precision"),
        F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("actual")), F.lit(0.0))
        .alias("recall"),
    )


# ------------------------------------------------------------------- tuning


def grid(impurities: Sequence[str], depths: Sequence[int], bins: Sequence[int]):
    return list(itertools.product(impurities, depths, bins))


def grid_scores(examples: DataFrame, sets: Sequence[str], points: Sequence[tuple[str, int, int]], seed: int = 42,
                parallelism: int = 4) -> DataFrame:
    """Accuracy of one tree per grid point, fitted on split ``train``, on each of the splits ``sets``.

    Trees grow level by level, so a shallower tree is the top of a deeper one:
    only the deepest tree of each impurity and number of bins is fitted, up to
    ``parallelism`` at once, and one scan scores it at all depths. Returns
    ``impurity, max_depth, max_bins, set, rows, accuracy``.
    """
    depths: dict[tuple[str, int], list[int]] = {}
    for impurity, depth, bins in points:
        depths.setdefault((impurity, bins), []).append(depth)
    train = examples.where(F.col("split") == "train")
    judged = examples.where(F.col("split").isin(*sets)).select("split", "label", VECTOR)

    def score(tree: tuple[str, int]) -> list[tuple]:
        (impurity, bins), grown = tree, depths[tree]
        model = forest.fit(train, VECTOR, "label", impurity, max(grown), bins, seed)
        hits = [F.avg((F.col("label") == F.col("prediction")[i]).cast("double")) for i in range(len(grown))]
        found = model.transform(judged, VECTOR, grown).groupBy("split").agg(F.count(F.lit(1)), F.array(*hits)).collect()
        return [(impurity, depth, bins, name, rows, hit) for name, rows, shares in found for depth, hit in zip(grown, shares)]

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        scores = [row for rows in pool.map(score, depths) for row in rows]
    return examples.sparkSession.createDataFrame(
        scores, "impurity string, max_depth int, max_bins int, set string, rows long, accuracy double")


def permutation_importance(model, rows: DataFrame, width: int, seed: int = 42) -> DataFrame:
    """How much of the model's accuracy on ``rows (line_id, label, features)`` each feature carries.

    Rows are put in a random order and each gets the value of the one before
    it, in one feature at a time; the first gets that of the last. One scan
    then scores every row as it is and with each of its ``width`` exchanged
    values. Returns ``feature, accuracy, permuted_accuracy, importance``, and
    nothing for an empty table.
    """
    numbered = number_rows(rows.select("line_id", "label", "features"), [F.xxhash64(F.lit(seed), "line_id")])
    givers = numbered.select(((F.col("place") + 1) % F.col("group_size")).alias("place"), F.col("features").alias("given"))
    exchanged = F.transform(F.sequence(F.lit(-1), F.lit(width - 1)), lambda f: F.struct(
        f.alias("feature"), F.transform("features", lambda x, i: F.when(i == f, F.get("given", i)).otherwise(x)).alias("tried")))
    tried = numbered.join(givers, "place").select("label", F.inline(exchanged))
    hit = (F.col("label") == F.col("prediction")).cast("double")
    scored = model.transform(tried.select("label", "feature", array_to_vector("tried").alias(VECTOR))).groupBy("feature").agg(F.avg(hit).alias("hits"))
    # one row per feature, and feature -1 for the rows as they are
    whole = F.max(F.when(F.col("feature") < 0, F.col("hits"))).over(Window.partitionBy(F.lit(0)))
    return scored.select("feature", whole.alias("accuracy"), F.col("hits").alias("permuted_accuracy"),
                         (whole - F.col("hits")).alias("importance")).where("feature >= 0")


def rank_results(results: DataFrame, order: Sequence[Column] | None = None) -> DataFrame:
    """Number rows best first and mark the winner.

    The default order is validation accuracy descending, then the parameters
    ascending, which makes every rank unique. The result set is one row per
    grid point, so a single ordered window is bounded by the grid size.
    """
    if order is None:
        order = [F.desc("validation_accuracy"), F.asc("impurity"),
                 F.asc("max_depth"), F.asc("max_bins")]
    w = Window.orderBy(*order)
    ranked = results.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.withColumn("winner", F.col("rank") == 1)
