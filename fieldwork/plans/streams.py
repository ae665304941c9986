"""Streaming jobs run over a data folder until all available input is processed.

Each function starts its query with an ``availableNow`` trigger on the
table's files, waits for it, and returns the result table read back from the
sink. Re-running with the same ``out_dir`` resumes from the checkpoint and
processes only files that arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldwork.operators import features as FT
from fieldwork.operators import mixture as M
from fieldwork.runtime import new_output_dir
from fieldwork.sources.lines import read_table, torque_readings
from fieldwork.sources.sinks import load_mixture, save_mixture
from fieldwork.streaming import jobs as J
from fieldwork.streaming.sinks import read_if_exists, run_available, stream_table


def _dirs(spark: SparkSession, job: str, out_dir: str | None):
    out_dir = out_dir or new_output_dir(spark, job)
    return out_dir, f"{out_dir}/result", f"{out_dir}/checkpoint"


def stream_torque_station_counts(spark: SparkSession, data_dir: str,
                                 out_dir: str | None = None) -> DataFrame:
    _, out, cp = _dirs(spark, "stream_torque_station_counts", out_dir)
    run_available(J.start_station_counts(stream_table(spark, data_dir, "torque_lines"), out, cp))
    return J.read_station_counts(spark, out)


def stream_torque_hourly_windows(spark: SparkSession, data_dir: str,
                                 out_dir: str | None = None) -> DataFrame:
    _, out, cp = _dirs(spark, "stream_torque_hourly_windows", out_dir)
    run_available(J.start_hourly_windows(stream_table(spark, data_dir, "torque_lines"), out, cp))
    return J.read_hourly_windows(spark, out)


def stream_torque_watermark_windows(spark: SparkSession, data_dir: str,
                                    out_dir: str | None = None) -> DataFrame:
    _, out, cp = _dirs(spark, "stream_torque_watermark_windows", out_dir)
    run_available(J.start_watermark_windows(stream_table(spark, data_dir, "torque_lines"), out, cp))
    return J.read_watermark_windows(spark, out)


def stream_late_torque_lines(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    _, out, cp = _dirs(spark, "stream_late_torque_lines", out_dir)
    run_available(J.start_late_lines(stream_table(spark, data_dir, "torque_lines"), out, cp))
    return J.read_late_lines(spark, out)


def stream_component_assignment(spark: SparkSession, data_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    """Save the flag-group mixture of the whole table, load it once, score the stream."""
    root, out, cp = _dirs(spark, "stream_component_assignment", out_dir)
    model_path = f"{root}/mixture"
    if read_if_exists(spark, model_path) is None:
        grouped = FT.split_by_flag(torque_readings(read_table(spark, data_dir, "torque_lines")))
        save_mixture(M.init_from_groups(grouped).table(spark), model_path)
    mixture = M.Mixture1D.from_table(load_mixture(spark, model_path))
    query = J.start_component_assignment(
        stream_table(spark, data_dir, "torque_lines"), mixture, out, f"{root}/text", cp)
    run_available(query)
    return J.read_component_assignment(spark, out)


def stream_connection_label_counts(spark: SparkSession, data_dir: str,
                                   out_dir: str | None = None) -> DataFrame:
    _, out, cp = _dirs(spark, "stream_connection_label_counts", out_dir)
    run_available(J.start_label_counts(stream_table(spark, data_dir, "connection_lines"), out, cp))
    return J.read_label_counts(spark, out)


def stream_wiki_term_frequencies(spark: SparkSession, data_dir: str,
                                 out_dir: str | None = None) -> DataFrame:
    root, out, cp = _dirs(spark, "stream_wiki_term_frequencies", out_dir)
    query = J.start_term_frequencies(
        stream_table(spark, data_dir, "wiki_records"),
        read_table(spark, data_dir, "lemma_lexicon"), read_table(spark, data_dir, "stopwords"),
        out, f"{root}/quarantine", cp)
    run_available(query)
    return J.read_term_frequencies(spark, out)
