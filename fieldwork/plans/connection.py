"""Network-connection jobs: parse, profile, standardise and cluster with k-means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.functions.numeric import euclidean_distance as vector_distance
from fieldwork.operators import features as FT
from fieldwork.operators import kmeans as K
from fieldwork.operators.ordering import number_rows
from fieldwork.operators.sampling import bernoulli_sample as sample_rows
from fieldwork.operators.sampling import random_split
from fieldwork.runtime import cut_lineage, new_output_dir
from fieldwork.sources.lines import (
    CONNECTION_LINE,
    connection_records,
    distinct_lines,
    malformed,
    parse_connection,
    read_table,
)

SEED = 42
WIDTH = 38
STANDARDISED_KS = list(range(60, 121, 10))
RAW_KS = sorted(set(range(5, 41, 5)) | set(range(30, 101, 10)))
SEEN_AND_UNSEEN = (("seen", 0.8), ("unseen", 0.2))
# connection vectors that one task of a fit holds: less than 100 MB
ROWS_PER_TASK = 100_000
QUANTILE_POINTS = [0.01, 0.25, 0.5, 0.75, 0.99]


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "connection_lines", key="line_id")


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return connection_records(_lines(spark, data_dir))


def parse_connection_lines(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Well-formed connection lines parsed; malformed ones written to quarantine."""
    out_dir = out_dir or new_output_dir(spark, "parse_connection_lines")
    parsed = parse_connection(distinct_lines(_lines(spark, data_dir)))
    malformed(parsed, "connection_lines").write.parquet(f"{out_dir}/quarantine")
    return parsed.where(F.col("reason").isNull()).select(
        "line_id", "protocol", "service", "state", "label", "features")


def numeric_features_with_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.numeric_features_with_label(_records(spark, data_dir))


def feature_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.feature_moments(_records(spark, data_dir), WIDTH)


def standardized(spark: SparkSession, data_dir: str):
    """``(line_id, label, z)`` and the moments used, over all well-formed rows."""
    records = _records(spark, data_dir)
    z, moments = FT.standardize(records, WIDTH)
    return z.select("line_id", "label", "z"), moments


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardized(spark, data_dir)[0]


def label_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per label as written, most frequent first."""
    parsed = parse_connection(_lines(spark, data_dir))
    # copies share their line, so only its label needs to be shuffled
    labels = parsed.where(F.col("reason").isNull()).select("line_id", "label").distinct()
    counts = labels.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
    return counts.orderBy(F.desc("rows"), F.asc("label"))


def connection_service_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per protocol and service: connections, labels, normal share, mean bytes each way."""
    r = _records(spark, data_dir)
    return r.groupBy("protocol", "service").agg(
        F.count(F.lit(1)).alias("connections"),
        F.count_distinct("label").alias("labels"),
        F.avg((F.col("label") == "normal.").cast("double")).alias("normal_share"),
        F.avg(F.col("features")[1]).alias("mean_src_bytes"),
        F.avg(F.col("features")[2]).alias("mean_dst_bytes"),
    )


def bernoulli_sample(spark: SparkSession, data_dir: str, fraction: float = 0.05,
                     seed: int = SEED) -> DataFrame:
    """About ``fraction`` of distinct connection lines, malformed ones included."""
    rows = distinct_lines(_lines(spark, data_dir)).select("line_id", "line")
    return sample_rows(rows, fraction, seed)


# ------------------------------------------------------------ per-label centroids


def label_centroids(z: DataFrame) -> DataFrame:
    """``cluster, center``: mean z per label (exact text), labels ascending numbered 0, 1, 2, ..."""
    cells = z.select("label", F.posexplode("z").alias("position", "x"))
    means = cells.groupBy("label", "position").agg(F.avg("x").alias("mean"))
    centers = means.groupBy("label").agg(F.transform(
        F.sort_array(F.collect_list(F.struct("position", "mean"))), lambda c: c["mean"]).alias("center"))
    return number_rows(centers, [F.col("label")]).select(F.col("place").cast("int").alias("cluster"), "center")


def _label_assigned(spark: SparkSession, data_dir: str) -> DataFrame:
    z = cut_lineage(standardize(spark, data_dir))
    return K.nearest(z, label_centroids(z))


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return _label_assigned(spark, data_dir).select("line_id", "cluster")


def distance_to_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    return _label_assigned(spark, data_dir).select("line_id", "cluster", "distance")


def cluster_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = _label_assigned(spark, data_dir).groupBy("cluster", "label").agg(
        F.count(F.lit(1)).alias("rows"))
    return counts.orderBy("cluster", "label")


def euclidean_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance of each raw vector to the column-wise mean vector."""
    records = _records(spark, data_dir)
    means, _, _ = FT.moments_table(records, WIDTH)
    centre = F.array(*[F.lit(float(m)) for m in means])
    return records.select("line_id", vector_distance(F.col("features"), centre).alias("distance"))


# ----------------------------------------------------------------- fitted k-means


def _standardised_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return cut_lineage(standardize(spark, data_dir), rows_per_task=ROWS_PER_TASK)


def _raw_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return cut_lineage(_records(spark, data_dir).select("line_id", "label", "features"), rows_per_task=ROWS_PER_TASK)


def fit_kmeans(spark: SparkSession, data_dir: str, k: int = 2, seed: int = SEED,
               tol: float = 1e-4) -> DataFrame:
    """Cluster sizes and costs of a k-means fit on standardised vectors."""
    z = _standardised_input(spark, data_dir)
    model = K.fit_kmeans(z, k, seed, tol, 20)
    return K.cluster_sizes_and_costs(model, z)


def cluster_centers(spark: SparkSession, data_dir: str, k: int = 2, seed: int = SEED) -> DataFrame:
    z = _standardised_input(spark, data_dir)
    return K.centers_table(spark, K.fit_kmeans(z, k, seed))


def clustering_score(spark: SparkSession, data_dir: str, k: int = 2, seed: int = SEED,
                     restarts: int = 1) -> DataFrame:
    z = _standardised_input(spark, data_dir)
    score = K.clustering_score(z, k, seed, restarts=restarts)
    return spark.createDataFrame([(k, score)], "k int, score double")


def kmeans_k_sweep(spark: SparkSession, data_dir: str, ks=None, seed: int = SEED) -> DataFrame:
    z = _standardised_input(spark, data_dir)
    scores = K.k_sweep(z, ks or STANDARDISED_KS, seed)
    return spark.createDataFrame(scores, "k int, score double")


def kmeans_restarts(spark: SparkSession, data_dir: str, k: int = 30, runs: int = 10,
                    tol: float = 1e-6, seed: int = SEED) -> DataFrame:
    """Cost of each of ``runs`` seeded fits on raw vectors; the cheapest is kept."""
    raw = _raw_input(spark, data_dir)
    _, costs = K.best_of_restarts(raw, k, seed, tol, 20, runs, col="features")
    best = min(costs, key=lambda rc: (rc[1], rc[0]))[0]
    return spark.createDataFrame(
        [(run, cost, run == best) for run, cost in costs], "run int, cost double, kept boolean")


def fitted_cluster_label_counts(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """k = 2 on raw vectors, cross-counted against the labels."""
    raw = _raw_input(spark, data_dir)
    model = K.fit_kmeans(raw, 2, seed, col="features")
    scored = model.transform(K.with_vector(raw, "features"))
    counts = scored.groupBy("cluster", "label").agg(F.count(F.lit(1)).alias("rows"))
    return counts.orderBy("cluster", "label")


def write_cluster_sample(spark: SparkSession, data_dir: str, fraction: float = 0.05,
                         seed: int = SEED, out_dir: str | None = None) -> DataFrame:
    """About 5 % of standardised rows as 'cluster,f0,f1,...' text, clusters from k = 2."""
    out_dir = out_dir or new_output_dir(spark, "write_cluster_sample")
    z = _standardised_input(spark, data_dir)
    model = K.fit_kmeans(z, 2, seed)
    sampled = sample_rows(model.transform(K.with_vector(z, "z")), fraction, seed)
    text = F.concat_ws(",", F.col("cluster").cast("string"), F.array_join(F.col("z").cast("array<string>"), ","))
    out = sampled.select("line_id", "cluster", text.alias("text"))
    out.select("text").write.text(f"{out_dir}/sample")
    return out


def _parsed_once(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """line_id and features of the well-formed lines, parsed in one pass; the others go to ``out_dir``'s quarantine."""
    parsed = parse_connection(distinct_lines(_lines(spark, data_dir)))
    stored = cut_lineage(parsed.select("line_id", "features", "reason", F.when(
        F.col("reason").isNotNull(), F.col("line")).alias("line")), rows_per_task=ROWS_PER_TASK)
    malformed(stored, "connection_lines").write.parquet(f"{out_dir}/quarantine")
    return stored.where(F.col("reason").isNull()).select("line_id", "features")


def connection_kmeans_job(spark: SparkSession, data_dir: str, ks=None, seed: int = SEED,
                          out_dir: str | None = None) -> DataFrame:
    """Quarantine, standardise (writing the statistics), score k = 60..120 by 10."""
    out_dir = out_dir or new_output_dir(spark, "connection_kmeans_job")
    z, moments = FT.standardize(_parsed_once(spark, data_dir, out_dir), WIDTH)
    spark.createDataFrame(moments).select("position", "mean", "dev").write.parquet(
        f"{out_dir}/standardisation")
    return spark.createDataFrame(K.k_sweep(z, ks or STANDARDISED_KS, seed), "k int, score double")


def connection_raw_k_sweep_job(spark: SparkSession, data_dir: str, ks=None, seed: int = SEED,
                               out_dir: str | None = None) -> DataFrame:
    """Quarantine, then score k-means on raw vectors for k = 5..40 by 5 and 30..100 by 10."""
    raw = _parsed_once(spark, data_dir, out_dir or new_output_dir(spark, "connection_raw_k_sweep_job"))
    return spark.createDataFrame(K.k_sweep(raw, ks or RAW_KS, seed, col="features"), "k int, score double")


def connection_anomalies(spark: SparkSession, data_dir: str, k: int = 100, top: int = 100,
                         seed: int = SEED) -> DataFrame:
    """The ``top`` connections farthest from their nearest centroid.

    Standardised vectors are clustered with k-means (k = 100 by default, past
    the elbow of the standardised sweep); a connection far from every
    centroid fits no usual pattern of traffic and is reported as an anomaly
    with its label, cluster and distance, farthest first. The report is a
    top-k: each task keeps only its own ``top`` candidates before the merge.
    """
    z = _standardised_input(spark, data_dir)
    model = K.fit_kmeans(z, k, seed)
    scored = K.assign_with_model(model, z)
    return K.farthest(scored.select("line_id", "label", "cluster", "distance"), top)


def save_detector(normal: DataFrame, folder: str, k: int = 100, exceed: float = 0.01, seed: int = SEED) -> None:
    """Learn what normal connections look like and save it below ``folder``.

    ``normal`` has ``features``. They are standardised and clustered into ``k``
    groups, or as many as there are different vectors. The alarm threshold is
    the smallest distance to a nearest centroid that at most ``exceed`` of the
    rows lie beyond. Saves the tables standardisation, centroids and threshold.
    """
    spark = normal.sparkSession
    if normal.isEmpty():
        raise ValueError("there are no normal connections to learn from")
    z, moments = FT.standardize(normal, WIDTH)
    z = cut_lineage(z.select("z"), rows_per_task=ROWS_PER_TASK)
    spark.createDataFrame(moments).select("position", "mean", "dev").write.parquet(f"{folder}/standardisation")
    different = z.distinct().limit(k + 1).collect()
    if len(different) > k:
        centroids = K.centers_table(spark, K.fit_kmeans(z, k, seed))
    else:
        # each vector is its own group; the estimator fails with fewer vectors than groups
        centroids = spark.createDataFrame([(i, r["z"]) for i, r in enumerate(different)], "cluster int, center array<double>")
    centroids.write.parquet(f"{folder}/centroids")
    distances = K.nearest(z, spark.read.parquet(f"{folder}/centroids")).select("distance")
    number_rows(distances, [-F.col("distance")]).where(
        F.col("place") == F.floor(F.col("group_size") * exceed)).select("distance").write.parquet(f"{folder}/threshold")


def raise_alarms(connections: DataFrame, folder: str) -> DataFrame:
    """Add ``distance`` and ``alarm`` to ``connections``, by the detector that :func:`save_detector` saved in ``folder``."""
    spark = connections.sparkSession
    moments = spark.read.parquet(f"{folder}/standardisation").orderBy("position").collect()
    threshold = spark.read.parquet(f"{folder}/threshold").first()["distance"]
    z = FT.standardize_with(connections, [m["mean"] for m in moments], [m["dev"] for m in moments], out="_z")
    found = K.nearest(z, spark.read.parquet(f"{folder}/centroids"), "_z")
    return found.withColumn("alarm", F.col("distance") > threshold).drop("_z", "cluster")


def connection_intrusion_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Learn from 80 % of the normal connections; report alarms per label among the unseen 20 % of all.

    Labels are compared in lower case. Side outputs below ``out_dir``:
    quarantine and the detector, for judging later connections.
    """
    out_dir = out_dir or new_output_dir(spark, "connection_intrusion_job")
    parsed = cut_lineage(parse_connection(distinct_lines(_lines(spark, data_dir))).select(
        "line_id", "line", "label", "features", "reason"))
    malformed(parsed, "connection_lines").write.parquet(f"{out_dir}/quarantine")
    good = parsed.where(F.col("reason").isNull()).select("line_id", F.lower("label").alias("label"), "features")
    split = random_split(good, SEED, SEEN_AND_UNSEEN)
    save_detector(split.where("split = 'seen' AND label = 'normal.'"), f"{out_dir}/detector")
    judged = raise_alarms(split.where("split = 'unseen'"), f"{out_dir}/detector")
    return judged.groupBy("label").agg(F.count(F.lit(1)).alias("connections"), F.count_if("alarm").alias("alarms")).withColumn(
        "alarm_rate", F.col("alarms") / F.col("connections"))


# -------------------------------------------------------------------- sketches


def approx_feature_quantiles(spark: SparkSession, data_dir: str,
                             accuracy: int = 10_000) -> DataFrame:
    """1 %, 25 %, 50 %, 75 % and 99 % points of every raw feature in one pass.

    Each position keeps a mergeable quantile summary (rank error about
    1 / ``accuracy`` of the rows); tasks merge their summaries per position,
    so the cost is one scan and a tiny merge.
    """
    cells = _records(spark, data_dir).select(F.posexplode("features").alias("position", "x"))
    ps = F.array(*[F.lit(p) for p in QUANTILE_POINTS])
    per = cells.groupBy(F.col("position").cast("int").alias("position")).agg(
        F.percentile_approx("x", ps, accuracy).alias("values"))
    return per.select(
        "position", F.inline(F.arrays_zip(ps.alias("p"), F.col("values").alias("value"))))


def approx_top_services(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Services carrying at least ``share`` of the well-formed lines, with counts.

    A grouped count is combined on the map side, so only one partial count per
    service and task is shuffled; the counts are exact, well inside the
    allowed error.
    """
    r = _records(spark, data_dir)
    counts = r.groupBy("service").agg(F.count(F.lit(1)).alias("rows"))
    total = F.broadcast(counts.agg(F.sum("rows").alias("total")))  # one row
    return counts.join(total, F.col("rows") >= share * F.col("total")).select("service", "rows")


# ------------------------------------------------------------ reference SQL
# DuckDB statements over the raw table (registered as a view under its name)
# stating what the queries above return; tests compare the two.

_CONNECTION_SQL = f"""
WITH d AS (SELECT line_id, any_value(line) AS line FROM connection_lines GROUP BY line_id),
     s AS (SELECT line_id, string_split(line, ',') AS p FROM d
           WHERE regexp_full_match(line, '{CONNECTION_LINE}'))
SELECT line_id, p[2] AS protocol, p[3] AS service, p[4] AS state, p[42] AS label,
       list_transform([p[1]] || p[5:41], lambda x: TRY_CAST(trim(x) AS DOUBLE)) AS features
FROM s
"""

PARSED_CONNECTION_LINES_SQL = _CONNECTION_SQL

NUMERIC_FEATURES_WITH_LABEL_SQL = f"SELECT line_id, label, features FROM ({_CONNECTION_SQL})"

LABEL_HISTOGRAM_SQL = f"""
SELECT label, count(*) AS rows FROM ({_CONNECTION_SQL}) GROUP BY label ORDER BY rows DESC, label
"""

SERVICE_PROFILE_SQL = f"""
SELECT protocol, service, count(*) AS connections, count(DISTINCT label) AS labels,
       avg(CASE WHEN label = 'normal.' THEN 1.0 ELSE 0.0 END) AS normal_share,
       avg(features[2]) AS mean_src_bytes, avg(features[3]) AS mean_dst_bytes
FROM ({_CONNECTION_SQL}) GROUP BY protocol, service
"""

FEATURE_MOMENTS_SQL = f"""
WITH e AS (SELECT generate_subscripts(features, 1) - 1 AS position, unnest(features) AS x
           FROM ({_CONNECTION_SQL}))
SELECT CAST(position AS INTEGER) AS position, count(*) AS n, sum(x) AS total,
       sum(x * x) AS sum_sq, avg(x) AS mean, stddev_pop(x) AS dev
FROM e GROUP BY position
"""

DISTANCE_TO_MEAN_SQL = f"""
WITH c AS ({_CONNECTION_SQL}),
     e AS (SELECT line_id, generate_subscripts(features, 1) AS i, unnest(features) AS x FROM c),
     m AS (SELECT i, avg(x) AS mean FROM e GROUP BY i)
SELECT line_id, sqrt(sum((x - mean) * (x - mean))) AS distance
FROM e JOIN m USING (i) GROUP BY line_id
"""
