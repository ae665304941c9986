"""The text queries against a plain-Python reading of the same sf0.001 tables."""

import os
import re
import xml.etree.ElementTree as ET
from collections import Counter

import pyarrow.parquet as pq

from fieldwork.plans import wiki

# Unicode White_Space code points (the property Java's \p{IsWhite_Space} tests)
WHITE_SPACE = ("\u0009\u000a\u000b\u000c\u000d \u0085     "
               "            　")
SPLIT = re.compile("[" + re.escape(WHITE_SPACE) + "]+")


def _pages(d):
    out = {}
    for rec in pq.read_table(os.path.join(d, "wiki_records.parquet")).to_pylist():
        try:
            page = ET.fromstring(rec["xml"])
        except ET.ParseError:
            continue
        rev = page.find("revision")
        text = rev.find("text").text or ""
        out[rec["offset"]] = (int(page.find("id").text), page.find("title").text,
                              int(rev.find("id").text), text)
    return out


def test_pages_match_python_parser(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    want = _pages(d)
    got = {r.offset: (r.page_id, r.title, r.revision_id, r.text)
           for r in wiki.read_wiki_pages(spark, d).collect()}
    assert got == want


def test_term_counts_match_python(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    lexicon = {r["form"]: r["lemma"]
               for r in pq.read_table(os.path.join(d, "lemma_lexicon.parquet")).to_pylist()}
    stop = {r["word"] for r in pq.read_table(os.path.join(d, "stopwords.parquet")).to_pylist()}
    want = Counter()
    for offset, (_, _, _, text) in _pages(d).items():
        for token in SPLIT.split(text):
            if not token:
                continue
            lemma = lexicon.get(token, token)
            if len(lemma) > 2 and lemma not in stop and lemma.isalpha():
                want[(offset, lemma.lower())] += 1
    got = {(r.offset, r.term): r.n for r in wiki.term_frequencies(spark, d).collect()}
    assert got == dict(want)


def _python_counts(d):
    lexicon = {r["form"]: r["lemma"]
               for r in pq.read_table(os.path.join(d, "lemma_lexicon.parquet")).to_pylist()}
    stop = {r["word"] for r in pq.read_table(os.path.join(d, "stopwords.parquet")).to_pylist()}
    docs = {o: p for o, p in _pages(d).items() if SPLIT.sub("", p[3])}
    counts = Counter()
    for offset, (_, _, _, text) in docs.items():
        for token in SPLIT.split(text):
            lemma = lexicon.get(token, token)
            if token and len(lemma) > 2 and lemma not in stop and lemma.isalpha():
                counts[(offset, lemma.lower())] += 1
    return docs, counts


def test_weights_and_summaries_match_python(spark, data_root):
    import math

    d = os.path.join(data_root, "sf0.001")
    docs, counts = _python_counts(d)
    doc_terms, df = Counter(), Counter()
    for (offset, term), n in counts.items():
        doc_terms[offset] += n
        df[term] += 1
    weights = {(o, t): n / doc_terms[o] * math.log(len(docs) / df[t]) for (o, t), n in counts.items()}
    got = {(r.offset, r.term): r for r in wiki.tf_idf(spark, d).collect()}
    assert set(got) == set(weights)
    for key, w in weights.items():
        assert math.isclose(got[key].weight, w, rel_tol=1e-9, abs_tol=1e-12)
        assert got[key].df == df[key[1]] and got[key].doc_terms == doc_terms[key[0]]

    totals = {r.offset: r for r in wiki.page_term_totals(spark, d).collect()}
    assert set(totals) == set(docs)
    for offset in docs:
        mine = {t: n for (o, t), n in counts.items() if o == offset}
        assert totals[offset].doc_terms == sum(mine.values())
        assert totals[offset].distinct_terms == len(mine)
        top = min(mine.items(), key=lambda tn: (-tn[1], tn[0]))[0] if mine else None
        assert totals[offset].top_term == top

    ranks = {(r.offset, r.rank): r.term for r in wiki.top_terms_per_page(spark, d).collect()}
    for offset in docs:
        mine = sorted(((-w, t) for (o, t), w in weights.items() if o == offset))[:10]
        for rank, (_, term) in enumerate(mine, start=1):
            assert ranks[(offset, rank)] == term


def test_latest_revisions_match_python(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    best = {}
    for offset, (pid, title, rev, text) in sorted(_pages(d).items()):
        if pid not in best or rev > best[pid][1]:
            best[pid] = (offset, rev, title, text)
    got = {r.page_id: (r.offset, r.revision_id, r.title, r.text)
           for r in wiki.wiki_latest_revisions(spark, d).collect()}
    assert got == best
