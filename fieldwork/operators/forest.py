"""Deep decision trees and random forests whose cost grows with the rows, not with the nodes times the rows.

Trees grow as those of ``pyspark.ml`` do: the same candidate thresholds, gains
and order among equal splits. While a node has many rows, all tasks count its
classes and the sums choose its split. Once it has few, its rows move to one
task, which finishes the subtree. A fitted model is a table with one row per
subtree; rows that are scored move to the subtrees that they reach.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.runtime import new_output_dir

# rows of a node that one task takes over with all that grows below it
ROWS_PER_SUBTREE = 250_000
# rows that follow a tree together: each step takes the same few array operations for one row as for many
ROWS_PER_BLOCK = 65_536
NODES_SCHEMA = ("tree int, part int, feature array<int>, split array<int>, child array<int>, "
                "categories binary, counts array<int>")


@dataclass(frozen=True)
class Plan:
    """What every task needs to know to grow or follow trees."""

    trees: int
    classes: int
    impurity: str
    max_depth: int
    # features tried at a node
    tried: int
    seed: int
    # per feature the number of categories, 0 for a number
    arity: list[int]
    # per feature the candidate thresholds, ascending; a value's bin is the number of thresholds below it
    thresholds: list[list[float]]
    # categories up to which every division in two is tried; more are first put in order of impurity
    divided: int

    @property
    def bins(self) -> int:
        return max(*self.arity, *(len(t) + 1 for t in self.thresholds))

    @property
    def set_bytes(self) -> int:
        """Bytes that hold one bit per category."""
        return max(1, (max(self.arity) + 7) // 8)

    def to_bins(self, vectors: np.ndarray) -> np.ndarray:
        """Bins of rows of numbers, one array per feature."""
        return np.stack([x.astype(np.uint16) if a else np.searchsorted(t, x).astype(np.uint16)
                         for x, a, t in zip(vectors.T, self.arity, self.thresholds)])


@dataclass
class Nodes:
    """Nodes of a tree from its root down, level by level; the right child follows the left one."""

    # -1 for a leaf
    feature: np.ndarray
    # the last bin that goes left, for a number
    split: np.ndarray
    child: np.ndarray
    # the categories that go left, one bit each
    categories: np.ndarray
    # rows per class and node
    counts: np.ndarray

    def goes_left(self, node: np.ndarray, bins: np.ndarray, arity: Sequence[int], rows: np.ndarray | None = None) -> np.ndarray:
        """Whether each of ``rows``, or of all, goes left at its node."""
        feature = self.feature[node]
        value = bins[feature, np.arange(len(node)) if rows is None else rows]
        left = value <= self.split[node]
        chosen = np.flatnonzero(np.asarray(arity)[feature] > 0)
        if len(chosen):
            value = value[chosen]
            left[chosen] = self.categories[node[chosen], value >> 3] >> (value & 7) & 1
        return left

    def find(self, bins: np.ndarray, arity: Sequence[int], depth: int = 1 << 30) -> np.ndarray:
        """The node that each row reaches after at most ``depth`` steps."""
        at = np.zeros(bins.shape[1], np.int64)
        moving = np.flatnonzero(self.feature[at] >= 0)
        while len(moving) and depth > 0:
            node = at[moving]
            at[moving] = self.child[node] + ~self.goes_left(node, bins, arity, moving)
            moving = moving[self.feature[at[moving]] >= 0]
            depth -= 1
        return at

    def as_row(self, tree: int, part: int) -> dict:
        return {"tree": tree, "part": part, "feature": self.feature, "split": self.split, "child": self.child,
                "categories": self.categories.tobytes(), "counts": self.counts.ravel()}

    @staticmethod
    def from_row(row: dict, classes: int) -> Nodes:
        feature, split, child, counts = (np.asarray(row[c], np.int64) for c in ("feature", "split", "child", "counts"))
        return Nodes(feature, split, child, np.frombuffer(row["categories"], np.uint8).reshape(len(feature), -1),
                     counts.reshape(classes, -1))


def candidate_thresholds(values: np.ndarray, limit: int) -> list[float]:
    """At most about ``limit`` thresholds between the different values, with as many rows between any two."""
    different, rows = np.unique(values, return_counts=True)
    middles = (different[:-1] + different[1:]) / 2
    if len(middles) <= limit:
        return middles.tolist()
    stride, seen, found = len(values) / (limit + 1), np.cumsum(rows), []
    target = stride
    for i in range(1, len(different)):
        if abs(seen[i - 1] - target) < abs(seen[i] - target):
            found.append(float(middles[i - 1]))
            target += stride
    return found


def impurity_of(kind: str, counts: np.ndarray) -> np.ndarray:
    """Gini impurity or entropy of columns of class counts."""
    shares = counts / np.maximum(counts.sum(0), 1)
    out = np.full(counts.shape[1], 1.0 if kind == "gini" else 0.0)
    for share in shares:
        out -= share * (share if kind == "gini" else np.log(np.where(share > 0, share, 1)) / np.log(2))
    return out


def best_splits(plan: Plan, totals: np.ndarray, cells: Callable[[int], tuple[np.ndarray, np.ndarray, np.ndarray]]) -> Nodes:
    """The best split of each node, or a leaf where none gains anything; children are not yet numbered.

    ``totals`` has the class counts per node. ``cells`` gives, for a feature,
    node, bin and class counts of all bins with rows, in this order, for the
    nodes that try the feature.
    """
    nodes = totals.shape[1]
    found = Nodes(np.full(nodes, -1), np.full(nodes, -1), np.full(nodes, -1),
                  np.zeros((nodes, plan.set_bytes), np.uint8), totals)
    gain, whole, size = np.zeros(nodes), impurity_of(plan.impurity, totals), totals.sum(0)
    for feature, arity in enumerate(plan.arity):
        node, value, counts = cells(feature)
        if not len(node):
            continue
        every_division = 0 < arity <= plan.divided
        if every_division:
            # one candidate per set of categories that leaves out the last; bits name the set
            trying, place = np.unique(node, return_inverse=True)
            table = np.zeros((plan.classes, len(trying), arity), np.int64)
            table[:, place, value] = counts
            sets = np.arange(1, 1 << (arity - 1))
            left = (table @ (sets >> np.arange(arity)[:, None] & 1)).reshape(plan.classes, -1)
            node, value = np.repeat(trying, len(sets)), np.tile(sets, len(trying))
            first = np.arange(0, len(node), len(sets))
        else:
            if arity:
                rank = counts[1] if plan.classes == 2 else impurity_of(plan.impurity, counts)
                order = np.lexsort((value, rank, node))
                node, value, counts = node[order], value[order], counts[:, order]
            first = np.flatnonzero(np.diff(node, prepend=-1))
            left = np.cumsum(counts, 1)
            left -= np.repeat(left[:, first] - counts[:, first], np.diff(first, append=len(node)), axis=1)
        right = totals[:, node] - left
        lefts, rights = left.sum(0), right.sum(0)
        gains = whole[node] - lefts / size[node] * impurity_of(plan.impurity, left) - rights / size[node] * impurity_of(
            plan.impurity, right)
        gains[(lefts == 0) | (rights == 0)] = 0
        highest = np.zeros(nodes)
        highest[node[first]] = np.maximum.reduceat(gains, first)
        # of equal splits the first
        at = np.flatnonzero((gains == highest[node]) & (gains > gain[node]))
        better, which = np.unique(node[at], return_index=True)
        at = at[which]
        gain[better], found.feature[better], found.split[better] = gains[at], feature, value[at]
        if arity:
            found.categories[better] = 0
            if every_division:
                for category in range(arity):
                    found.categories[better, category >> 3] |= ((value[at] >> category & 1) << (category & 7)).astype(np.uint8)
            else:
                last = np.full(nodes, -1)
                last[better] = at
                lefts = np.flatnonzero(np.arange(len(node)) <= last[node])
                np.bitwise_or.at(found.categories, (node[lefts], value[lefts] >> 3), (1 << (value[lefts] & 7)).astype(np.uint8))
    return found


def tried_features(plan: Plan, nodes: int, rng: np.random.Generator) -> np.ndarray:
    """For each feature and node whether the node tries it."""
    width = len(plan.arity)
    return rng.random((width, nodes)).argsort(0).argsort(0) < plan.tried if plan.tried < width else np.ones((width, nodes), bool)


def grow(plan: Plan, bins: np.ndarray, labels: np.ndarray, depth: int, rng: np.random.Generator) -> Nodes:
    """The whole subtree over these rows, whose root lies at ``depth``."""
    node, labels = np.zeros(len(labels), np.int64), labels.astype(np.int64)
    totals, levels, first = np.bincount(labels, minlength=plan.classes)[:, None], [], 0
    while totals.shape[1]:
        # a node that has one class only is a leaf
        tried = tried_features(plan, totals.shape[1], rng) & ((totals > 0).sum(0) > 1) & (depth < plan.max_depth)

        def cells(feature: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            rows = np.flatnonzero(tried[feature][node])
            keys, n = np.unique((node[rows] * plan.bins + bins[feature, rows]) * plan.classes + labels[rows], return_counts=True)
            cell, label = np.divmod(keys, plan.classes)
            new = np.diff(cell, prepend=-1) != 0
            counts = np.zeros((plan.classes, np.count_nonzero(new)), np.int64)
            counts[label, np.cumsum(new) - 1] = n
            return *np.divmod(cell[new], plan.bins), counts

        level = best_splits(plan, totals, cells)
        inner = level.feature >= 0
        place = np.cumsum(inner) - 1
        first += len(inner)
        level.child[inner] = first + 2 * place[inner]
        levels.append(level)
        going = np.flatnonzero(inner[node])
        node, bins, labels = node[going], bins[:, going], labels[going]
        node = 2 * place[node] + ~level.goes_left(node, bins, plan.arity)
        children = 2 * np.count_nonzero(inner)
        totals = np.bincount(labels * children + node, minlength=plan.classes * children).reshape(plan.classes, children)
        depth += 1
    return prune(levels)


def prune(levels: list[Nodes]) -> Nodes:
    """One tree of its levels, without splits between two leaves that predict the same."""
    tree = Nodes(*(np.concatenate([getattr(level, name) for level in levels], axis=axis) for name, axis in (
        ("feature", 0), ("split", 0), ("child", 0), ("categories", 0), ("counts", 1))))
    predicted, end = tree.counts.argmax(0), len(tree.feature)
    for level in reversed(levels):
        at = np.arange(end - len(level.feature), end)
        end = at[0]
        at = at[tree.feature[at] >= 0]
        left = tree.child[at]
        same = (tree.feature[left] < 0) & (tree.feature[left + 1] < 0) & (predicted[left] == predicted[left + 1])
        tree.feature[at[same]] = tree.child[at[same]] = -1
    kept = np.zeros(len(tree.feature), bool)
    kept[0] = True
    children = tree.child[tree.child >= 0]
    # children of a dropped split are leaves, so nothing below them is left over
    kept[children] = kept[children + 1] = True
    place = np.cumsum(kept) - 1
    return Nodes(tree.feature[kept], tree.split[kept], np.where(tree.child >= 0, place[tree.child], -1)[kept],
                 tree.categories[kept], tree.counts[:, kept])


def fit(examples: DataFrame, vector: str, label: str, impurity: str, max_depth: int, max_bins: int, seed: int,
        trees: int | None = None, tried: int | None = None) -> TreeModel:
    """One tree over all rows, or a forest of ``trees``, each over rows drawn with replacement.

    ``vector`` and ``label`` carry ML attributes, which name the categories and
    classes. Each node tries ``tried`` features, drawn anew, or all.
    """
    spark, folder = examples.sparkSession, new_output_dir(examples.sparkSession, "trees")
    attributes = examples.schema[vector].metadata["ml_attr"]
    width, classes = attributes["num_attrs"], examples.schema[label].metadata["ml_attr"]["num_vals"]
    nominal = {a["idx"]: a["num_vals"] for a in attributes["attrs"].get("nominal", [])}
    arity = [nominal.get(i, 0) for i in range(width)]
    if max(arity) > max_bins:
        raise ValueError(f"max_bins is {max_bins}, but a feature has {max(arity)} categories")
    table = examples.select(vector_to_array(vector).alias("x"), F.col(label).cast("int").alias("y"))
    rows = table.count()
    if not rows:
        raise ValueError("there are no rows to learn from")
    max_bins = min(max_bins, rows)
    # candidate thresholds need no more than this many rows, as in pyspark.ml
    enough = max(max_bins ** 2, 10_000)
    known = (table.sample(enough / rows, seed) if enough < rows else table).select("x").toArrow()["x"].combine_chunks()
    known = known.flatten().to_numpy().reshape(-1, width)
    thresholds = [[] if a else candidate_thresholds(x, max_bins - 1) for x, a in zip(known.T, arity)]
    plan = Plan(trees or 1, classes, impurity, max_depth, tried or width, seed, arity, thresholds,
                int(np.log2(max_bins // 2 + 1) + 1) if classes > 2 else 0)

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        for batch in _joined(batches):
            n = len(batch)
            bins = plan.to_bins(batch["x"].flatten().to_numpy().reshape(n, width))
            times = rng.poisson(1, (trees, n)) if trees else np.ones((1, n))
            # no tree may be left without rows
            times[times.sum(1) == 0, 0] = 1
            yield pa.record_batch({"bins": [bins.tobytes()], "labels": [batch["y"].to_numpy().astype(np.uint8).tobytes()],
                                   "times": [times.astype(np.uint8).tobytes()]})

    table.mapInArrow(prepare, "bins binary, labels binary, times binary").write.parquet(f"{folder}/rows")
    stored = spark.read.parquet(f"{folder}/rows")
    tops, depths, finished = _grow_tops(stored, plan, rows)

    def hand_over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bins, labels, times in _blocks(batches, plan):
            for tree, top in enumerate(tops):
                drawn = np.repeat(np.arange(len(labels)), times[tree])
                for part, at in _by_value(top.find(bins, arity)[drawn]):
                    if (tree, part) not in finished:
                        yield pa.record_batch({"tree": pa.array([tree], pa.int32()), "part": pa.array([part], pa.int32()),
                                               "bins": [bins[:, drawn[at]].tobytes()], "labels": [labels[drawn[at]].tobytes()]})

    def finish(group: pa.Table) -> pa.Table:
        tree, part = group["tree"][0].as_py(), group["part"][0].as_py()
        bins = np.concatenate([np.frombuffer(b.as_buffer(), np.uint16).reshape(width, -1) for b in group["bins"]], axis=1)
        labels = np.concatenate([np.frombuffer(b.as_buffer(), np.uint8) for b in group["labels"]])
        grown = grow(plan, bins, labels, depths[tree][part], np.random.default_rng([seed, tree, part]))
        return _as_table([grown.as_row(tree, part)])

    parts = sum(int((top.feature < 0).sum()) for top in tops)
    moved = stored.mapInArrow(hand_over, "tree int, part int, bins binary, labels binary").repartition(
        max(2 * parts, spark.sparkContext.defaultParallelism), "tree", "part")
    moved.groupBy("tree", "part").applyInArrow(finish, NODES_SCHEMA).write.parquet(f"{folder}/model/nodes")
    # the tops have part -1; a leaf of theirs that no task took over is a subtree of one node
    rest = [top.as_row(tree, -1) for tree, top in enumerate(tops)]
    for tree, part in finished:
        none = np.array([-1])
        rest.append(Nodes(none, none, none, tops[tree].categories[:1], tops[tree].counts[:, [part]]).as_row(tree, part))
    spark.createDataFrame(_as_table(rest), NODES_SCHEMA).write.mode("append").parquet(f"{folder}/model/nodes")
    spark.createDataFrame([asdict(plan)], PLAN_SCHEMA).coalesce(1).write.parquet(f"{folder}/model/plan")
    return TreeModel(spark, f"{folder}/model")


PLAN_SCHEMA = ("trees int, classes int, impurity string, max_depth int, tried int, seed long, arity array<int>, "
               "thresholds array<array<double>>, divided int")


def _as_table(rows: list[dict]) -> pa.Table:
    numbers = pa.list_(pa.int32())
    return pa.Table.from_pylist(rows, pa.schema([("tree", pa.int32()), ("part", pa.int32()), ("feature", numbers), (
        "split", numbers), ("child", numbers), ("categories", pa.binary()), ("counts", numbers)]))


def _by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each different value with its places."""
    if len(values):
        order = np.argsort(values, kind="stable")
        different, first = np.unique(values[order], return_index=True)
        yield from zip(different.tolist(), np.split(order, first[1:]))


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``ROWS_PER_BLOCK``, none of them empty."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= ROWS_PER_BLOCK:
            yield pa.concat_batches(held)
            held, rows = [], 0
    if rows:
        yield pa.concat_batches(held)


def _blocks(batches: Iterator[pa.RecordBatch], plan: Plan) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for bins, labels, times in zip(*(batch[c] for c in ("bins", "labels", "times"))):
            yield (np.frombuffer(bins.as_buffer(), np.uint16).reshape(len(plan.arity), -1),
                   np.frombuffer(labels.as_buffer(), np.uint8), np.frombuffer(times.as_buffer(), np.uint8).reshape(plan.trees, -1))


def _grow_tops(stored: DataFrame, plan: Plan, rows: int) -> tuple[list[Nodes], list[list[int]], set[tuple[int, int]]]:
    """Grow every tree, one scan a level, until its open nodes have few enough rows for one task.

    Returns the trees, the depth of each node and the leaves that are finished, as tree and node.
    """
    def leaf(counts: np.ndarray) -> Nodes:
        none = np.full(counts.shape[1], -1)
        return Nodes(none, none.copy(), none.copy(), np.zeros((len(none), plan.set_bytes), np.uint8), counts)

    tops = [leaf(np.zeros((plan.classes, 1), np.int64)) for _ in range(plan.trees)]
    depths, finished = [[0] for _ in tops], set()
    large = [(tree, 0) for tree in range(plan.trees)] if rows > ROWS_PER_SUBTREE else []
    while large:
        tried = {(t, n): np.flatnonzero(tried_features(plan, 1, np.random.default_rng([plan.seed, t, n, 1]))[:, 0]) for t, n in large}

        def count(batches: Iterator[pa.RecordBatch], tried=tried, tops=tops) -> Iterator[pa.RecordBatch]:
            sums = {key: np.zeros((len(f), plan.bins * plan.classes), np.int32) for key, f in tried.items()}
            for bins, labels, times in _blocks(batches, plan):
                for tree in {t for t, _ in tried}:
                    drawn = np.repeat(np.arange(len(labels)), times[tree])
                    for node, at in _by_value(tops[tree].find(bins, plan.arity)[drawn]):
                        at = drawn[at]
                        for i, f in enumerate(tried.get((tree, node), ())):
                            sums[tree, node][i] += np.bincount(bins[f, at].astype(np.int64) * plan.classes + labels[at],
                                                               minlength=plan.bins * plan.classes).astype(np.int32)
            for (tree, node), table in sums.items():
                yield pa.record_batch({"tree": pa.array([tree], pa.int32()), "part": pa.array([node], pa.int32()), "sums": [table.tobytes()]})

        def choose(group: pa.Table) -> pa.Table:
            tree, node = group["tree"][0].as_py(), group["part"][0].as_py()
            features = tried[tree, node].tolist()
            table = sum(np.frombuffer(s.as_buffer(), np.int32).astype(np.int64) for s in group["sums"]).reshape(
                len(features), plan.bins, plan.classes)

            def cells(feature: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
                here = table[features.index(feature)] if feature in features else table[0, :0]
                value = np.flatnonzero(here.sum(1))
                return np.zeros(len(value), np.int64), value, here[value].T

            split = best_splits(plan, table[0].sum(0)[:, None], cells)
            if split.feature[0] >= 0:
                # the class counts of both children
                here = table[features.index(split.feature[0])]
                bins = np.tile(np.arange(plan.bins, dtype=np.uint16), (len(plan.arity), 1))
                if plan.arity[split.feature[0]]:
                    bins, here = bins[:, :plan.arity[split.feature[0]]], here[:plan.arity[split.feature[0]]]
                left = split.goes_left(np.zeros(bins.shape[1], np.int64), bins, plan.arity)
                split.counts = np.stack([split.counts[:, 0], here[left].sum(0), here[~left].sum(0)], 1)
            return _as_table([split.as_row(tree, node)])

        chosen = stored.mapInArrow(count, "tree int, part int, sums binary").groupBy("tree", "part").applyInArrow(
            choose, NODES_SCHEMA).toArrow().to_pylist()
        large = []
        for row in sorted(chosen, key=lambda r: (r["tree"], r["part"])):
            tree, node, top = row["tree"], row["part"], tops[row["tree"]]
            counts = np.array(row["counts"]).reshape(plan.classes, -1)
            top.counts[:, node] = counts[:, 0]
            if row["feature"][0] < 0:
                finished.add((tree, node))
                continue
            top.feature[node], top.split[node], top.child[node] = row["feature"][0], row["split"][0], len(top.feature)
            top.categories[node] = np.frombuffer(row["categories"], np.uint8)
            below, children = depths[tree][node] + 1, leaf(counts[:, 1:])
            for i, size in enumerate(counts[:, 1:].sum(0)):
                child = len(top.feature) + i
                if below >= plan.max_depth or np.count_nonzero(counts[:, 1 + i]) == 1:
                    finished.add((tree, child))
                elif size > ROWS_PER_SUBTREE:
                    large.append((tree, child))
            depths[tree] += [below, below]
            tops[tree] = Nodes(*(np.concatenate([getattr(top, c), getattr(children, c)], axis=int(c == "counts"))
                                 for c in ("feature", "split", "child", "categories", "counts")))
    return tops, depths, finished


class TreeModel:
    """A fitted tree or forest, kept as tables in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder, self.nodes = folder, spark.read.schema(NODES_SCHEMA).parquet(f"{folder}/nodes")
        self.plan = Plan(**spark.read.parquet(f"{folder}/plan").first().asDict())
        self.numFeatures, self.getNumTrees = len(self.plan.arity), self.plan.trees

    @property
    def totalNumNodes(self) -> int:
        inner = F.size(F.filter("feature", lambda f: f >= 0))
        return self.nodes.agg(F.sum(F.when(F.col("part") < 0, inner).otherwise(F.size("feature")))).first()[0]

    def write(self) -> TreeModel:
        """The model itself, so that it is saved like one of ``pyspark.ml``: ``model.write().save(folder)``."""
        return self

    def save(self, folder: str) -> None:
        """Copy the model to a new folder; :class:`TreeModel` reads it from there."""
        self.nodes.write.parquet(f"{folder}/nodes")
        self.nodes.sparkSession.read.parquet(f"{self.folder}/plan").write.parquet(f"{folder}/plan")

    def transform(self, rows: DataFrame, vector: str = "vec", depths: Sequence[int] | None = None) -> DataFrame:
        """Add ``prediction``, the class with the largest sum of shares in the leaves that a row reaches.

        With ``depths`` it is an array with what the trees would predict had
        they been grown to each of these depths only.
        """
        plan, spark = self.plan, rows.sparkSession
        folder, limits = new_output_dir(spark, "scored-rows"), list(depths or [plan.max_depth])
        tops = {r["tree"]: Nodes.from_row(r, plan.classes) for r in self.nodes.where("part < 0").toArrow().to_pylist()}
        rows.withColumn("_id", F.monotonically_increasing_id()).write.parquet(folder)
        stored = spark.read.parquet(folder)

        def hand_over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in _joined(batches):
                ids = batch["_id"].to_numpy()
                bins = plan.to_bins(batch["x"].flatten().to_numpy().reshape(len(ids), -1))
                for tree, top in tops.items():
                    for part, at in _by_value(top.find(bins, plan.arity)):
                        yield pa.record_batch({"tree": pa.array([tree], pa.int32()), "part": pa.array([part], pa.int32()),
                                               "block": ids[:1], "ids": [ids[at].tobytes()], "bins": [bins[:, at].tobytes()]})

        def shares_at(top: Nodes, nodes: Nodes, shares: np.ndarray, bins: np.ndarray, part: int, depth: int) -> np.ndarray:
            above = _depth_of(top, part)
            if depth < above:
                reached = top.find(bins, plan.arity, depth)
                return (top.counts[:, reached] / top.counts[:, reached].sum(0)).T.astype(np.float32)
            return shares[nodes.find(bins, plan.arity, depth - above)]

        def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(len(batch)):
                    tree = batch["tree"][i].as_py()
                    if not batch["ids"][i].is_valid:
                        # a subtree comes before the rows that reach it
                        nodes = Nodes.from_row({c: batch[c][i].values if c != "categories" else batch[c][i].as_buffer()
                                                for c in ("feature", "split", "child", "categories", "counts")}, plan.classes)
                        shares = (nodes.counts / nodes.counts.sum(0)).T.astype(np.float32)
                        continue
                    bins = np.frombuffer(batch["bins"][i].as_buffer(), np.uint16).reshape(len(plan.arity), -1)
                    votes = np.stack([shares_at(tops[tree], nodes, shares, bins, batch["part"][i].as_py(), d) for d in limits], 1)
                    yield pa.record_batch({"block": batch["block"].slice(i, 1), "ids": batch["ids"].slice(i, 1), "votes": [votes.tobytes()]})

        def vote(group: pa.Table) -> pa.Table:
            ids = np.concatenate([np.frombuffer(b.as_buffer(), np.int64) for b in group["ids"]])
            votes = np.concatenate([np.frombuffer(b.as_buffer(), np.float32) for b in group["votes"]]).reshape(
                len(ids), len(limits), plan.classes)
            # every tree has voted once on every row
            order = np.argsort(ids, kind="stable")
            sums = votes[order].reshape(-1, plan.trees, len(limits), plan.classes).sum(1, dtype=np.float64)
            predicted = pa.FixedSizeListArray.from_arrays(pa.array(sums.argmax(2).astype(float).ravel()), len(limits))
            return pa.table({"_id": ids[order][::plan.trees], "prediction": predicted.cast(pa.list_(pa.float64()))})

        asked = stored.select("_id", vector_to_array(vector).alias("x")).mapInArrow(
            hand_over, "tree int, part int, block long, ids binary, bins binary")
        subtrees = self.nodes.where("part >= 0")
        meeting = subtrees.unionByName(asked, allowMissingColumns=True).repartition(
            max(subtrees.count(), spark.sparkContext.defaultParallelism), "tree", "part")
        votes = meeting.sortWithinPartitions("tree", "part", F.col("ids").isNotNull()).mapInArrow(
            follow, "block long, ids binary, votes binary").groupBy("block").applyInArrow(vote, "_id long, prediction array<double>")
        predicted = votes if depths else votes.withColumn("prediction", F.col("prediction")[0])
        return stored.join(predicted, "_id").drop("_id")


def _depth_of(tree: Nodes, node: int) -> int:
    depth = 0
    while node:
        node, depth = int(np.flatnonzero((tree.child == node) | (tree.child == node - 1) & (tree.child > 0))[0]), depth + 1
    return depth
