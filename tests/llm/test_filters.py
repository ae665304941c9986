"""Quality, toxicity, secrets and archives on small made-up rows."""

import io
import itertools
import random
import time
import zipfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldwork.llm import archives, quality, secret_scan, toxicity


def test_quality_measures_and_group_thresholds(spark):
    draw = random.Random(0)
    prose = lambda n: " ".join("".join(draw.choice("abcdefg") for _ in range(draw.randint(3, 7))) for _ in range(n))
    eight = "one two three four five six seven eight"
    rows = [(i, prose(60), "en", "a") for i in range(60)]
    rows += [(100, prose(60).replace(" ", "$$$ "), "en", "a"), (101, " ".join([prose(1)] * 7 + [prose(40)]), "en", "a"),
             (102, f"{eight} x {eight}\n\nx\nx", "en", "a"), (103, None, None, None), (104, " \n\t", "en", None),
             (105, prose(60), None, "a"), (106, prose(20_000), "en", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    out = {r.doc_id: r for r in quality.judge_documents(quality.text_measures(docs)).collect()}
    assert len(out) == len(rows)
    assert all(out[i].kept for i in [*range(60), 105, 106])
    assert not out[100].kept and not out[100].base_failed and not out[101].kept
    assert (out[102].n_words, out[102].n_repeat_words, out[102].n_dup_lines, out[102].base_failed) == (19, 18, 1, True)
    assert out[103].n_words == out[104].n_words == 0 and out[103].base_failed
    assert quality.judge_documents(quality.text_measures(docs.limit(0))).count() == 0
    own = quality.text_measures(docs.selectExpr("*", "5 AS n_tokens", "'x' AS n_words"))
    assert own.columns.count("n_words") == 1 and own.where("n_tokens = 5 and n_words = 60").count() > 0


def test_toxic_words_are_learned_and_located(spark):
    # invented words stand for insults
    draw = random.Random(3)
    clean = lambda: [f"w{draw.randint(0, 3000)}" for _ in range(60)]
    rows = []
    for i in range(400):
        words = clean()
        if i % 4 == 0:
            words[draw.randint(0, 59)] = "Grumbolt" + draw.choice(["", "s", "ing", "!"])
        rows.append((" ".join(words), int(i % 4 == 0)))
    model = toxicity.fit_tag_model(rows)
    tests = [("you grumbolted w1", True), (" ".join(clean()), False), (None, False), ("", False),
             (" ".join(clean() * 500), False), (" ".join(clean() * 500) + " grumbolts", True)]
    docs = spark.createDataFrame(tests, "text string, toxic boolean")
    out = docs.withColumn("r", toxicity.score_text(F.col("text"), model)).collect()
    assert all((r.r.score >= 0.5) == r.toxic and 0 <= r.r.score <= 1 for r in out)
    assert [(s.start, s.stop) for s in out[0].r.spans] == [(4, 14)]
    nothing = toxicity.fit_tag_model([("only clean text", 0), (None, 1)])
    assert docs.withColumn("r", toxicity.score_text(F.col("text"), nothing)).where("r.score > 0").count() == 0


def test_tag_probabilities_equal_enumeration():
    model = toxicity.TagModel({"bad": 2.0, "odd": -0.5, toxicity.COMPANY[0]: 0.7, toxicity.COMPANY[1]: 0.3}, -1.5,
                              [[0.4, -0.8], [-0.3, 0.9]])
    draw = random.Random(1)
    for length in [1, 2, 5, 9]:
        words = draw.choices(["bad", "odd", "plain"], k=length)
        places, chances = model.toxic_words(np.array([model.word_score(w) for w in words]))
        assert places == [i for i, w in enumerate(words) if w != "plain"]
        total, toxic = 0.0, np.zeros(length)
        for tags in itertools.product([0, 1], repeat=length):
            score = sum(model.steps[a][b] for a, b in zip((0, *tags), tags))
            for i, tag in enumerate(tags):
                company = 0.7 * any(p < i for p in places) + 0.3 * any(p > i for p in places)
                score += tag * (model.bias + (model.weights[words[i]] + company if i in places else 0))
            total += np.exp(score)
            toxic += np.exp(score) * np.array(tags)
        assert np.allclose(chances, toxic[places] / total)


def test_one_ambiguous_word_does_not_condemn_a_long_text():
    # the invented word "snark" is frequent in toxic texts and rare in clean ones
    draw = random.Random(5)

    def text(length, every):
        return " ".join("snark" if draw.random() < 1 / every else f"w{draw.randint(0, 3000)}" for _ in range(length))

    rows = [(text(draw.randint(60, 900), 20 if i % 4 == 0 else 700), int(i % 4 == 0)) for i in range(800)]
    model = toxicity.fit_tag_model(rows[:600])

    def toxic(text):
        words = text.split()
        return model.document_score(model.toxic_words(np.array([model.word_score(w) for w in words]))[1], len(words)) >= 0.5

    found = [(toxic(t), bool(label)) for t, label in rows[600:]]
    assert sum(a == b for a, b in found) >= 0.95 * len(found)
    assert sum("snark" in t for t, label in rows[600:] if not label) > 50


def test_secrets_are_found_and_masked(spark):
    # made-up credentials
    key, token = "AKIA" + "Q7Z4" * 4, "q8Zr5Tn2Wx7Lc4Vb9Km3"
    rows = [
        (1, f"é {key} and Password = 'abc123' token=abc", "assign:27:45,access:2:22", "é [SECRET] and [SECRET]' token=abc"),
        (2, f"see {token}.", "entropy_base64:4:24", "see [SECRET]."),
        (3, "an_example_Key1_for_documentation ordinarywordsthatarelong", "", None),
        (4, None, "", None), (5, "", "", None), (6, "token:token:abcdefgh", "", None),
        (7, "a 3ax6xnjp29jd6fds4gc373sgvjxteol0 b", "entropy_lower:2:34", "a [SECRET] b"),
        (8, "K5QW7ZTN2LX4VBM3RJ6HYPC2DSGE4UFA", "entropy_upper:0:32", "[SECRET]"),
        (9, "aaaaaaaaaabbbbbbbbbbzz1 ABABABABABABABABABABZ1", "", None),
    ]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id int, text string")
    found = {r.doc_id: {f"{s.kind}:{s.start}:{s.stop}" for s in r.secrets} for r in secret_scan.find_secrets(docs).collect()}
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(docs).collect()}
    for i, text, spans, out in rows:
        assert found[i] == set(filter(None, spans.split(","))), i
        assert masked[i] == (out if out is not None else text)


def test_windowed_entropy(spark):
    rows = [("aaaaaaaa",), ("abcdabcd",), ("aaaaabcd",), ("ab",)]
    out = spark.createDataFrame(rows, "s string").select(secret_scan.windowed_entropy(F.col("s"), "abcd", 4)).collect()
    assert [round(r[0], 6) for r in out] == [0, 2, 2, 0]


def test_archives_round_trip(spark, scratch):
    html = "<p>" + "é" * 100
    rows = [(3, html, 1), (1, html, 1), (2, "tiny", 1), (4, "tiny", 1), (5, None, 1), (6, "x" * 300_000, 1)]
    pages = archives.mark_revisits(spark.createDataFrame(rows, "id long, html string, refers_to int"), "id", F.col("html"))
    records = pages.select(F.col("id").cast("string").alias("record_id"), F.element_at(F.array(*map(F.lit, [
        "http://a.example/", "http://a/{b}?{", "http://a/\u2028 x", None])), (F.col("id") % 4 + 1).cast("int")).alias("target_uri"),
                           "payload", "digest", F.col("refers_to").cast("string").alias("refers_to"))
    out = {r.record_id: r for r in archives.read_archives(archives.write_archives(records, f"{scratch}/a")).collect()}
    assert {k: r.record_type for k, r in out.items()} == {**dict.fromkeys("12456", "response"), "3": "revisit"}
    assert out["3"].refers_to == "1" and bytes(out["3"].payload) == b""
    assert all(bytes(out[str(i)].payload).decode() == (h or "") for i, h, _ in rows if i != 3)
    none = archives.write_archives(records.limit(0), f"{scratch}/b")
    assert archives.read_archives(none).count() == 0


def test_zip_directories_with_wide_fields_and_comments():
    class File(io.BytesIO):
        def size(self):
            return len(self.getvalue())

        def read_at(self, length, offset):
            return self.getvalue()[offset:offset + length]

    file = File()
    with zipfile.ZipFile(file, "w") as package:
        with package.open("archive/a", "w", force_zip64=True) as member:
            member.write(b"stored")
        package.writestr("packed", b"x" * 99, zipfile.ZIP_DEFLATED)
        package.comment = b"a comment"
    (name, at, length), = archives.stored_members(file)
    assert name == "archive/a" and file.read_at(length, at) == b"stored"
    with pytest.raises(ValueError):
        list(archives.stored_members(File(b"not a package")))


def test_long_random_strings_take_time_in_proportion(spark):
    """A made-up embedded image of 300,000 characters takes seconds; with the square of its length it would be hours."""
    draw = random.Random(8)
    image = "".join(draw.choices("BCDFGHJKbcdfghjk0123456789", k=300_000))
    docs = spark.createDataFrame([(1, f"see {image}\nend")], "doc_id long, text string")
    begin = time.perf_counter()
    found = secret_scan.find_secrets(docs).first().secrets
    assert [(s.start, s.stop, s.kind) for s in found] == [(4, 300_004, "entropy_base64")]
    assert time.perf_counter() - begin < 60
