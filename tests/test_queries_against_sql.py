"""Named queries over the sf0.001 tables against the reference SQL kept beside them."""

import datetime as dt
import math
import os

import duckdb
import pytest

from fieldwork.plans import connection, cover, lines, torque, wiki

TABLES = ["cover_lines", "connection_lines", "torque_lines", "wiki_records", "stopwords",
          "lemma_lexicon"]

CASES = [
    (cover.labeled_points, cover.LABELED_POINTS_SQL),
    (cover.collapse_one_hot, cover.COLLAPSED_ONE_HOT_SQL),
    (cover.confusion_matrix, cover.CONFUSION_MATRIX_SQL),
    (cover.accuracy, cover.ACCURACY_SQL),
    (cover.class_precision_recall, cover.CLASS_PRECISION_RECALL_SQL),
    (cover.cover_class_balance, cover.COVER_CLASS_BALANCE_SQL),
    (connection.numeric_features_with_label, connection.NUMERIC_FEATURES_WITH_LABEL_SQL),
    (connection.label_histogram, connection.LABEL_HISTOGRAM_SQL),
    (connection.connection_service_profile, connection.SERVICE_PROFILE_SQL),
    (connection.feature_moments, connection.FEATURE_MOMENTS_SQL),
    (connection.euclidean_distance, connection.DISTANCE_TO_MEAN_SQL),
    (torque.split_by_flag, torque.FLAG_GROUPS_SQL),
    (torque.select_torque_features, torque.TORQUE_FEATURES_SQL),
    (torque.attach_predictions, torque.STAND_IN_PREDICTIONS_SQL),
    (torque.torque_dedup_lines, torque.FIRST_ARRIVALS_SQL),
    (torque.torque_row_counts, torque.TORQUE_ROW_COUNTS_SQL),
    (torque.group_moments, torque.GROUP_MOMENTS_SQL),
    (torque.gmm_init_from_labels, torque.START_MIXTURE_SQL),
    (torque.assign_components, torque.START_MIXTURE_ASSIGNMENT_SQL),
    (torque.station_reading_profile, torque.STATION_READING_PROFILE_SQL),
    (torque.torque_daily_station_counts, torque.DAILY_STATION_COUNTS_SQL),
    (lines.feature_width, lines.FIELD_COUNT_RANGES_SQL),
    (wiki.load_stopwords, wiki.DISTINCT_STOPWORDS_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return _norm(tuple(v))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _close(a, b):
    if isinstance(a, tuple):
        return isinstance(b, tuple) and len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    return a == b


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, data_root, query, sql):
    d = os.path.join(data_root, "sf0.001")
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    got_df = query(spark, d)
    ref = con.execute(sql)
    assert [c[0].lower() for c in ref.description] == [c.lower() for c in got_df.columns]
    key = lambda r: tuple((x is None, str(x)) for x in r)
    got = sorted((tuple(_norm(v) for v in r) for r in got_df.collect()), key=key)
    want = sorted((tuple(_norm(v) for v in r) for r in ref.fetchall()), key=key)
    assert len(got) == len(want)
    assert all(_close(a, b) for a, b in zip(got, want))
