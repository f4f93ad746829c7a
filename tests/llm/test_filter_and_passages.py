"""Repeated passages, filter interactions and spelling variants against brute force, on texts made up for these tests."""

from __future__ import annotations

import itertools
import os
import random
import re
import tempfile
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import SparkSession, functions as F

from costbook.llm import filter_audit, repeated_passages, spelling_variants

LETTERS = "abcdefghijklmnopqrstuvwxyz"


@pytest.fixture(scope="module")
def spark():
    scratch = tempfile.mkdtemp(prefix="corpus-tests-")
    session = SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4").getOrCreate()
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(scratch)
    return session


def prose(seed, n):
    pick = random.Random(seed)
    return "".join(pick.choices("abcdefg éö漢\n", k=n))


@pytest.fixture(scope="module")
def rows():
    """Odd texts, copies, shared passages that begin and end anywhere, and passages a text repeats itself."""
    passage, other = prose(1, 300), prose(2, 90)
    texts = [None, "", "short", passage, passage, passage[40:200] + prose(3, 80) + passage[10:95], prose(4, 30) + other + prose(5, 200) + other]
    texts += [other[7:80] + prose(6, 10) + other[7:80], "x" * 200, "x" * 49, "x" * 50, prose(7, 20_000) + passage]
    texts += [prose(100 + i, 70) + passage[i * 5 : i * 5 + 60 + i] + other[i:] for i in range(20)]
    ids = list(range(len(texts)))
    random.Random(3).shuffle(ids)
    return [*zip(ids, texts), (ids[3], passage), (ids[5], prose(8, 60) + other), (None, passage), (None, None)]


def expected_spans(rows):
    first = {}
    for doc, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - 49 if doc is not None else 0):
            first[data[i : i + 50]] = min(doc, first.get(data[i : i + 50], doc))
    out = []
    for doc, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 2, bool)
        for i in range(len(data) - 49 if doc is not None else 0):
            if first[data[i : i + 50]] < doc:
                gone[i + 1 : i + 51] = True
        edges = np.flatnonzero(gone[1:] != gone[:-1])
        out.append((doc, len(data), tuple(map(tuple, edges.reshape(-1, 2).tolist())), bytes(b for b, g in zip(data, gone[1:]) if not g)))
    return Counter(out)


@pytest.mark.parametrize("crowded", [50_000, 2])
def test_repeated_passages(spark, rows, crowded):
    table = spark.createDataFrame([(*r, "kept", 1) for r in rows], "doc_id long, text string, removed string, starts int").repartition(3)
    got = repeated_passages.without_repeats(table, crowded).collect()
    assert Counter((r.doc_id, r.n_bytes, tuple(map(tuple, r.removed)), bytes(r.kept)) for r in got) == expected_spans(rows)


def test_repeated_passages_of_an_empty_table(spark):
    assert repeated_passages.without_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def fails(text):
    words = re.findall(r"[^\x20\x09-\x0d]+", text)
    flags = [len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), re.search("[#$%&*|]", text)]
    return {name for name, flag in zip("ABCD", flags) if flag}


@pytest.mark.parametrize("prefix_bytes", [1 << 24, 100])
def test_filter_interactions(spark, prefix_bytes):
    pick = random.Random(5)
    start = "the same beginning of many texts " * 6
    texts = [None, "", " \n", "A", "a#", "A\x1c\x85b", start, start[:16], start[:15]]
    texts += [start * pick.randint(0, 1) + " ".join(pick.choices([f"w{i}" for i in range(pick.choice([20, 200]))], k=pick.randint(5, 90))) + pick.choice(["", "&", "ABCDEFGHIJ" * 4]) for _ in range(60)]
    rows = [(i if i != 11 else None, t, pick.choice(["web", "books", None, ""])) for i, t in enumerate(texts + texts[::2] + texts[::7])]
    labels = [(i, pick.choice([0, 1, None]), pick.choice([0, 1])) for i in range(0, len(rows), 2)] + [(None, 1, 1)]
    first = {}
    for doc, text, _ in rows:
        if doc is not None:
            first.setdefault(text or "", doc)
    quality = {doc: (good == 1, toxic == 1) for doc, good, toxic in labels if doc is not None}
    failed = [(part or "", fails(text or "") | ({"E"} if doc is not None and first[text or ""] < doc else set()), *quality.get(doc, (False, False))) for doc, text, part in rows]
    expected, removed_by = {}, Counter()
    for part in {f[0] for f in failed}:
        for order in map("".join, itertools.permutations("ABCDE")):
            left = [f for f in failed if f[0] == part]
            for step, name in enumerate(order, 1):
                gone = [f for f in left if name in f[1]]
                left = [f for f in left if name not in f[1]]
                fail = [f for f in failed if f[0] == part and name in f[1]]
                expected[part, order, step] = [len(left), len(gone), len(fail) - len(gone), sum(f[1] == {name} for f in fail), sum(f[2] for f in gone), sum(f[3] for f in gone)]
                removed_by[part, name] += len(gone)
    table = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("part", F.lit(1)).repartition(3)
    got = filter_audit.filter_interactions(table, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), prefix_bytes).collect()
    assert {tuple(r[:3]): list(r[3:]) for r in got} == {k: [*v, removed_by[k[0], k[1][k[2] - 1]]] for k, v in expected.items()}
    assert len(got) == len(expected)


def test_filter_interactions_of_an_empty_table(spark):
    documents = spark.createDataFrame([], "doc_id long, text string, source string")
    assert filter_audit.filter_interactions(documents, spark.createDataFrame([], "doc_id long, quality int, toxic int")).collect() == []


def near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("block_words", [1000, 3])
def test_spelling_groups(spark, block_words):
    pick = random.Random(9)
    counts = {}
    for _ in range(60):
        word = "".join(pick.choices("abcé", k=pick.randint(7, 12)))
        for n in (pick.randint(500, 3000), pick.randint(20, 60), 2, 3):
            counts.setdefault(word, n)
            place = pick.randrange(len(word))
            word = word[:place] + pick.choice(["", "a", "zz", word[place] * 2]) + word[place + 1 :]
    counts |= {"a": 5, "b": 50, "ab": 700, "x" * 40: 30, "x" * 41: 2, "x" * 5000: 3, "abcdabcd": 40, "abcdabce": 40, "abcdabcf": 4}
    expected = {}
    for word, n in counts.items():
        others = sorted((-m, w) for w, m in counts.items() if near(word, w))
        form = others[0][1] if others and -others[0][0] >= 10 * n else None
        expected[word] = [form, n, len(others), counts[form] if form else None]
    table = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    got = {r.word: r for r in spelling_variants.spelling_groups(table, block_words=block_words).collect()}
    assert {w: [r.form, r.n, r.n_near, r.form_n] for w, r in got.items()} == expected
    for word, row in got.items():
        while expected[word][0]:
            word = expected[word][0]
        assert row.root == word


def test_words_are_counted_over_all_texts(spark):
    texts = ["Elephant elephant ÉLÉPHANT élephant", "ELEPHANT1elephants short", None, "", "elephants,elephants"]
    table = spark.createDataFrame([(t,) for t in texts], "text string").repartition(2)
    assert dict(map(tuple, spelling_variants.word_counts(table).collect())) == {"elephant": 3, "elephants": 3}
    assert spelling_variants.document_spelling_groups(table.limit(0)).collect() == []
