"""Near-duplicates, repeated lines and edit fingerprints against brute force on small texts."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from fieldwork.llm import edit_fingerprints, line_dedup, simhash
from fieldwork.llm.components import connected_components


def groups_by_hand(nodes, linked):
    group = {n: n for n in nodes}
    for _ in nodes:
        for a in nodes:
            for b in nodes:
                if linked(a, b):
                    group[a] = group[b] = min(group[a], group[b])
    return group


def test_components_of_chains_stars_and_pairs(spark):
    chain = [(i, i + 1) for i in range(40)]
    links = chain + [(100, i) for i in range(101, 130)] + [(201, 200), (200, 201), (300, 300)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}, 200: 200, 201: 200}


@pytest.mark.parametrize("distance", [2, 3])
def test_links_join_all_fingerprints_within_the_distance(spark, distance):
    draw = random.Random(distance)
    values = [draw.getrandbits(64) for _ in range(12)]
    for v in list(values):
        for _ in range(5):
            for bit in draw.sample(range(64), draw.randint(1, 4)):
                v ^= 1 << bit
            values.append(v)
    signed = sorted({v - (1 << 64) if v >> 63 else v for v in [*values, 0, (1 << 64) - 1]})
    near = lambda a, b: ((a ^ b) & ((1 << 64) - 1)).bit_count() <= distance
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), distance)
    pairs = [tuple(r) for r in links.collect()]
    assert pairs and all(near(a, b) for a, b in pairs)
    made = groups_by_hand(signed, lambda a, b: (a, b) in pairs)
    assert made == groups_by_hand(signed, near)


def test_simhash_bits_and_odd_rows(spark):
    text = "The Quick brown fox  jumps\tover the lazy dog the quick brown fox"
    words = text.encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.text_fingerprint(text) == want
    assert simhash.text_fingerprint("Two words") == xxhash.xxh64_intdigest(b"two words", 42)
    long = " ".join(str(i % 700) for i in range(30_000))
    rows = [(5, text, 1), (2, text, 1), (7, None, 1), (8, " \n", 1), (None, "alone", 1), (9, long, 1), (9, long, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    found = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(docs).collect()}
    assert found == {5: 2, 2: 2, 7: 7, 8: 7, None: None, 9: 9}
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_one_document_of_each_group_is_kept(spark):
    draw = random.Random(4)
    one, two, three, four = (" ".join(f"w{draw.random()}" for _ in range(40)) for _ in range(4))
    rows = [(2, one), (1, one), (None, one), (3, two), (3, two), (None, three), (None, three), (5, four)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(1, one), (3, two), (0, three), (5, four)])


def test_later_copies_of_long_runs_are_deleted(spark):
    line = lambda name, words: " ".join(f"{name}{i}" for i in range(words))
    passage = [line("p", 30), "", line("q", 25)]
    rows = [
        (1, "\n".join(["start", *passage, "end"]), "a"),
        (2, "\n".join(["other", "end", *passage, line("own", 60)]), "b"),
        (3, "\n".join(passage), "c"),
        (4, "\n".join([line("r", 55), "between", line("r", 55), line("r", 55)]), "d"),
        (5, "\n".join(["start", "end", passage[0]]), "e"),  # too short to delete
        (6, None, "f"), (7, "", "g"), (8, line("own", 60), "h"), (8, line("own", 60), "h"), (None, line("own", 60), "i"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, line string")
    out = line_dedup.drop_repeated_runs(docs).collect()
    text = {r.doc_id: r.text for r in out}
    assert len(out) == len(rows)
    assert text[1] == rows[0][1] and text[5] == rows[4][1] and text[6] is None and text[7] == ""
    assert text[2] == "\n".join(["other", "end", line("own", 60)])
    assert text[3] == "" and text[4] == line("r", 55) + "\nbetween"
    assert text[8] == text[None] == line("own", 60)  # rows without a key of their own are left alone
    assert line_dedup.drop_repeated_runs(docs.limit(0)).count() == 0


def test_runs_are_deleted_to_their_last_line(spark):
    """Short random lines, so that runs recur in many contexts, against all common runs with any earlier place."""
    draw = random.Random(3)
    choices = [" ".join(f"w{n}.{i}" for i in range(n)) for n in (1, 7, 12, 20, 26, 60)] + ["", "  "]
    texts = ["\n".join(draw.choice(choices) for _ in range(draw.randint(0, 25))) for _ in range(60)]
    split = [text.split("\n") for text in texts]
    full = [[i for i, line in enumerate(lines) if line.split()] for lines in split]
    places = [(doc, n) for doc, lines in enumerate(full) for n in range(len(lines))]
    gone = {doc: set() for doc in range(len(texts))}
    for doc, n in places:
        for other, m in places:
            if (other, m) >= (doc, n):
                break
            run = []
            for i, j in zip(full[doc][n:], full[other][m:]):
                if split[doc][i] != split[other][j]:
                    break
                run.append(i)
            if sum(len(split[doc][i].split()) for i in run) >= line_dedup.RUN_WORDS:
                gone[doc].update(range(run[0], run[-1] + 1))
    for doc, lines in enumerate(full):  # blank lines between deleted ones go with them
        for i, j in zip(lines, lines[1:]):
            if {i, j} <= gone[doc]:
                gone[doc].update(range(i, j))
    want = {doc: "\n".join(x for i, x in enumerate(lines) if i not in gone[doc]) for doc, lines in enumerate(split)}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.text for r in line_dedup.drop_repeated_runs(docs).collect()} == want
    assert any(want[doc] != text for doc, text in enumerate(texts))


def test_runs_inside_lines_are_deleted(spark):
    """Random words in random lines, against a search through all stretches of words."""
    draw = random.Random(5)
    passages = [[f"{name}{i}" for i in range(n)] for name, n in (("a", 50), ("b", 49), ("c", 75), ("d", 120))]
    passages += [["x"] * 70, ["y", "z"] * 40]
    texts = []
    for _ in range(80):
        words = []
        for _ in range(draw.randint(0, 4)):
            words += [f"own{draw.random()}" for _ in range(draw.randint(0, 30))]
            passage = draw.choice(passages)
            start = draw.randint(0, 20)
            words += passage[start:] if draw.random() < 0.5 else passage
        texts.append("".join(w + draw.choice([" ", " ", " ", "\n", "  "]) for w in words))
    seen, want = set(), {}
    for doc, text in enumerate(texts):
        words, gone = text.split(), set()
        for i in range(len(words) - line_dedup.RUN_WORDS + 1):
            stretch = tuple(words[i:i + line_dedup.RUN_WORDS])
            if stretch in seen:
                gone.update(range(i, i + line_dedup.RUN_WORDS))
            seen.add(stretch)
        want[doc] = [w for i, w in enumerate(words) if i not in gone]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.text.split() for r in line_dedup.drop_repeated_runs(docs).collect()} == want


def test_lines_around_a_deleted_run_stay_apart(spark):
    run = [f"p{i}" for i in range(60)]
    one, two = " ".join(run), " ".join(run[:30]) + "\n" + " ".join(run[30:])
    rows = [(0, one, one, 0), (1, f"a {one} b", "a b", 0), (2, f"c\n{one} d", "c\nd", 0), (3, f"e {one}\nf", "e\nf", 0),
            (4, f"g {two} h", "g\nh", 0), (5, f"i\n\n{two}\n j", "i\n\n j", 2), (6, f"{one} k", "k", 0), (7, f"l {two}", "l", 1)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    out = {r.doc_id: (r.text, r.n_lines_removed) for r in line_dedup.drop_repeated_runs(docs).collect()}
    assert out == {i: (text, n) for i, _, text, n in rows}


def test_edit_fingerprints_follow_edits(spark):
    draw = random.Random(1)
    text = "".join(draw.choice("abcdefgh ij\n") for _ in range(4000))
    near = text[:1000] + "xyz" + text[1000:3000] + text[3004:]
    other = "".join(draw.choice("abcdefgh ij\n") for _ in range(4000))
    rows = [(1, text), (2, near), (3, other), (4, text), (5, None), (6, ""), (7, "é" * 70_000)]
    prints = spark.createDataFrame(rows, "doc_id long, text string").withColumn(
        "fingerprint", edit_fingerprints.edit_fingerprint(F.col("text")))
    of = {r.doc_id: r.fingerprint for r in prints.collect()}
    assert of[1] == of[4] and of[5] == of[6] and edit_fingerprints.text_fingerprints([near])[0] == of[2]
    like = {r.b: r.like for r in prints.where("doc_id = 1").select(F.col("fingerprint").alias("one")).crossJoin(
        prints.select(F.col("doc_id").alias("b"), "fingerprint")).select(
        "b", edit_fingerprints.likeness(F.col("one"), F.col("fingerprint")).alias("like")).collect()}
    assert like[1] == 1 and like[2] > 0.8 and like[3] < 0.3
    groups = {r.doc_id: r.group_id for r in edit_fingerprints.near_duplicate_groups(prints).collect()}
    assert groups == {1: 1, 2: 1, 3: 3, 4: 1, 5: 5, 6: 5, 7: 7}


def test_chains_of_barely_like_fingerprints_are_grouped(spark):
    """Each second text is 0.8 like the first, and each third 0.8 like the second but not like the first."""
    draw, rows = random.Random(2), []
    for chain in range(200):
        value, flipped = draw.getrandbits(edit_fingerprints.BITS), draw.sample(range(edit_fingerprints.BITS), 204)
        for n, bits in enumerate([[], flipped[:102], flipped[102:]]):
            for bit in bits:
                value ^= 1 << bit
            rows.append((3 * chain + n, f"{value:0{edit_fingerprints.BITS // 4}x}"))
    prints = spark.createDataFrame(rows, "doc_id long, fingerprint string")
    groups = {r.doc_id: r.group_id for r in edit_fingerprints.near_duplicate_groups(prints).collect()}
    whole = sum(groups[i] == groups[i + 1] == groups[i + 2] == i for i in range(0, 600, 3))
    assert whole >= 196  # a chain has two links, each found with a chance of 99.8 %
