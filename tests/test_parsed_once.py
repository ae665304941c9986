"""Lines are parsed in one pass, however many filters and columns use the numbers."""

import pytest

from fieldwork.operators import classify as C
from fieldwork.plans import cover
from fieldwork.sources.lines import parse_connection


def times_parsed(table) -> int:
    return table._jdf.queryExecution().optimizedPlan().toString().count("RLIKE")


@pytest.fixture()
def folder(spark, scratch):
    numbers = [[2000 + i, *[i % 7] * 9, *(int(i % 4 == j) for j in range(4)), *(int(i % 40 == j) for j in range(40)), 1 + i % 7]
               for i in range(80)]
    spark.createDataFrame([(i, ",".join(map(str, n))) for i, n in enumerate(numbers)], "line_id long, line string").write.parquet(
        f"{scratch}/cover_lines.parquet")
    return scratch


@pytest.mark.parametrize("collapsed", [False, True])
def test_examples_without_quarantine(spark, folder, monkeypatch, collapsed):
    parsed, cut_lineage = [], cover.cut_lineage

    def noted(table, *args, **options):
        parsed.append(times_parsed(table))
        return cut_lineage(table, *args, **options)

    monkeypatch.setattr(cover, "cut_lineage", noted)
    assert cover.split_examples(spark, folder, collapsed).count() == 80
    assert sum(parsed) == 1


def test_unlabelled_lines(spark, folder, monkeypatch):
    forest = C.train_forest(cover.split_examples(spark, folder, collapsed=True), trees=2, max_depth=3, max_bins=60)
    forest.write().save(f"{folder}/forest")
    judged, predict = [], C.predict

    def noted(model, examples, **options):
        judged.append(times_parsed(examples))
        return predict(model, examples, **options)

    monkeypatch.setattr(C, "predict", noted)
    lines = spark.read.parquet(f"{folder}/cover_lines.parquet").selectExpr("line_id", "regexp_replace(line, ',[^,]*$', '') AS line")
    assert cover.score_lines(lines, f"{folder}/forest", f"{folder}/out").count() == 80
    assert judged == [0]


def test_connection_fields(spark):
    line = ",".join(["0", "tcp", "http", "SF", *map(str, range(37)), "normal."])
    parsed = parse_connection(spark.createDataFrame([(1, line), (2, "1,2"), (3, line.replace("36", "x"))], "line_id long, line string"))
    assert times_parsed(parsed) == 1
    good, short, odd = parsed.orderBy("line_id").collect()
    assert (good.protocol, good.service, good.state, good.label, good.reason) == ("tcp", "http", "SF", "normal.", None)
    assert good.features == [0.0, *map(float, range(37))]
    assert short.reason == "expected 42 fields, found 2" and short.features is None
    assert odd.reason == "field 0 or 4-40 is not a decimal number" and odd.label is None
