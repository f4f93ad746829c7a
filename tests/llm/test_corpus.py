"""Corpus operators against brute force, on small texts made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tempfile
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import SparkSession, functions as F

from costbook.llm import decontamination, language_scores, mixing, near_duplicates, perplexity, quality_classifier, quality_rules, sharding, token_counts, token_files
from costbook.llm.near_copies import closest_leaders, groups, links
from costbook.llm.pretokens import WordEncoder, tokenizer_file

WORDS = [f"{a}{b}" for a in ("ba", "ce", "di", "fo", "gu", "ö") for b in ("l", "m", "n", "rs", "t", "v", "x", "z")]
DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, n_words string"


@pytest.fixture(scope="module")
def spark():
    scratch = tempfile.mkdtemp(prefix="corpus-tests-")
    session = SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4").getOrCreate()
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(scratch)
    return session


def sentence(seed, n):
    pick = random.Random(seed)
    return " ".join(pick.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def texts():
    """Null, empty, blank, short and long texts, exact and near copies, repeated lines and odd characters."""
    base = sentence(1, 120)
    near = base.split()
    near[60] = "changed"
    odd = ["", None, " \n\t ", "one", "one two three", "a  b\n\n c\x1f\x00 <|endoftext|> 漢 !!", base, base, " ".join(near), sentence(2, 30) + "\n" + sentence(2, 30) + "\nlast"]
    return odd + [sentence(i, 40 + i) for i in range(10, 30)] + [sentence(99, 30_000)]


def documents(spark, texts):
    rows = [(i, t, "en" if i % 2 else None, ("hot", "a", None)[i % 3] if i > 9 else "hot", 0, "own") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT)


def words_of(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").lower())


def test_benchmark_overlap(spark, texts):
    items = [(1, sentence(10, 50)), (2, texts[6][30:300]), (2, "one two three"), (3, "one"), (None, "ce nothing"), (4, None), (5, "")]
    windows = {}
    for item, text in items:
        w = words_of(text)
        for i in range(max(0, len(w) - min(13, len(w)) + 1) if w else 0):
            windows.setdefault(tuple(w[i : i + min(13, len(w))]), set()).add(item)
    expected = {}
    for doc, text in enumerate(texts):
        w, hit, found = words_of(text), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    found |= {str(x) for x in windows[tuple(w[i : i + n])] if x is not None}
        expected[doc] = (len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit) and 20 * len(hit) >= len(w))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: tuple(r)[1:] for r in decontamination.overlap_report(documents(spark, texts), benchmark).collect()}
    assert got == expected
    kept = decontamination.without_contaminated(documents(spark, texts), benchmark)
    assert kept.columns == documents(spark, texts).columns
    assert {r.doc_id for r in kept.collect()} == {d for d, x in expected.items() if not x[4]}
    blocks = decontamination.mark_overlaps(documents(spark, texts), benchmark, block_words=20)
    assert {r.doc_id: r.hit for r in blocks.select("doc_id", decontamination.words_hit().alias("hit")).collect()} == {d: x[1] for d, x in expected.items()}


def test_items_in_several_benchmark_rows_are_listed_once(spark):
    passage = sentence(3, 40)
    benchmark = spark.createDataFrame([(1, passage), (1, passage[:150]), (2, passage)], "item_id long, text string")
    one, many = (decontamination.mark_overlaps(documents(spark, [passage]), benchmark, n).first()[decontamination.ITEMS] for n in (1000, 10))
    assert sorted(one) == sorted(many) == ["1", "2"]


def test_token_counts_and_files_agree_with_the_tokenizer(spark, texts, tmp_path):
    from tokenizers import Tokenizer

    path = tokenizer_file("byte_bpe_50k.json")
    own = Tokenizer.from_file(path)
    got = {r.doc_id: r.n_tokens for r in token_counts.with_token_counts(documents(spark, texts), path).collect()}
    assert got == {i: len(own.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}

    path = tokenizer_file("word_bpe_49k.json")
    own = Tokenizer.from_file(path)
    token_files.write_tokens(documents(spark, texts), str(tmp_path / "tokens"), path)
    rows = token_files.read_tokens(spark, str(tmp_path / "tokens"), token_files.digests, "doc_id long, start long, n_tokens long, ids_crc32 long").collect()
    start, expected = 0, {}
    for i, t in enumerate(texts):
        ids = np.array([*own.encode(t or "", add_special_tokens=False).ids, 2], "<u4")
        expected[i] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert {r.doc_id: tuple(r)[1:] for r in rows} == expected


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_words_built_from_known_ones_have_the_ids_of_the_tokenizer(name):
    """Made-up words of letters, signs, combining marks and special tokens."""
    encoder, pick = WordEncoder(tokenizer_file(name)), random.Random(5)
    signs = ["a", "Z", "é", "e", "\u0301", "\u0338", "Σ", ".", ",", "'s", "'S", "1", "漢", "<|endoftext|>", "<|EndOfText|>", "\u212a", "İ", "\x00", "😀"]
    words = ["".join(pick.choices(signs, k=pick.randint(0, 7))) for _ in range(5000)]
    ids, sizes = encoder.tokens(pa.array(words))
    expected = [x.ids for x in encoder.tokenizer.encode_batch(words, add_special_tokens=False)]
    assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == expected


def test_words_that_differ_in_capitals_or_a_last_sign_are_encoded_once(monkeypatch):
    encoder, asked = WordEncoder(tokenizer_file("word_bpe_49k.json")), []
    for name in ("encode", "encode_joined"):
        plain = getattr(encoder, name)
        monkeypatch.setattr(encoder, name, lambda words, plain=plain: asked.extend(words.to_pylist()) or plain(words))
    encoder.tokens(pa.array(["Some", "some,", "SOME.", "some", "sömé"]))
    assert sorted(asked) == ["", ",", ".", "some", "sömé"]


def test_packed_ids_come_back():
    values = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7], np.uint32)
    for n in range(len(values) + 1):
        assert (token_files.unpack(*token_files.pack(values[:n]), n) == values[:n]).all()


def test_near_duplicates(spark, texts):
    got = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(documents(spark, texts)).collect()}
    assert got == {i: 6 if i in (6, 7, 8) else i for i in range(len(texts))}
    twice = documents(spark, texts).union(documents(spark, texts).where("doc_id = 9"))
    assert sorted(r.doc_id for r in near_duplicates.one_of_each_group(twice).collect()) == [i for i in range(len(texts)) if i not in (7, 8)]


def test_signatures_ignore_how_often_a_text_repeats_itself():
    text = sentence(5, 80)
    once, thrice = (near_duplicates.throw_darts(*near_duplicates.shingles(pa.array([t])), 1) for t in (" ".join([text] * 2), " ".join([text] * 6)))
    assert np.isfinite(once).all() and (once == thrice).all()


def test_groups_follow_long_chains(spark):
    chain = spark.range(1, 200).selectExpr("id AS a", "id + 1 AS b")
    assert {r.root for r in groups(chain).collect()} == {1}


def test_links_within_one_crowded_bucket(spark):
    """Texts that share a passage but are unlike; every fifth one has a near copy much later in the bucket."""
    passage = [f"shared{i}" for i in range(60)]
    texts = [" ".join(passage + [f"own{n}x{i}" for i in range(40)]) for n in range(60)]
    texts += [t + " end" for t in texts[4::5]]
    table = documents(spark, texts)
    crowded = near_duplicates.signatures(table).withColumn("bands", F.array(F.lit(1).cast("long")))
    found = links(crowded, table.select(F.col("doc_id").alias("id"), "text"), near_duplicates.shingles, 0.8, near_duplicates.COORDINATES)
    assert sorted(map(tuple, found.collect())) == [(n, 60 + n // 5) for n in range(4, 60, 5)]


def test_links_through_a_text_that_is_not_the_first_of_its_bucket(spark):
    """Edited copies that are like their original, which comes last, but not like each other."""
    original = [f"word{i}" for i in range(250)]
    texts = []
    for n in range(40):
        copy = list(original)
        for place in range(n + 5, 250, 62)[:4]:
            copy[place] = f"edit{n}"
        texts.append(" ".join(copy))
    table = documents(spark, [*texts, " ".join(original)])
    crowded = near_duplicates.signatures(table).withColumn("bands", F.array(F.lit(1).cast("long")))
    found = links(crowded, table.select(F.col("doc_id").alias("id"), "text"), near_duplicates.shingles, 0.8, near_duplicates.COORDINATES)
    assert {r.id: r.root for r in groups(found).collect()} == {i: 0 for i in range(1, 41)}


def test_crowded_buckets_lose_few_links_and_make_few_pairs(spark):
    """400 unlike texts that share a passage, and 400 edited copies of them, all in one bucket."""
    passage = [f"shared{i}" for i in range(60)]
    texts = [" ".join(passage + [f"own{n}x{i}" for i in range(40)]) for n in range(400)]
    texts += [t.replace(f"own{n}x{20 + n % 15} ", "edited ") for n, t in enumerate(texts)]
    table = documents(spark, texts)
    crowded = near_duplicates.signatures(table).withColumn("bands", F.array(F.lit(1).cast("long")))
    by_id = table.select(F.col("doc_id").alias("id"), "text")
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    alike = {(a, b) for a in range(800) for b in range(a + 1, 800) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    assert len(alike) == 400
    found, exact = ({tuple(r) for r in links(crowded, by_id, near_duplicates.shingles, 0.8, near_duplicates.COORDINATES, k).collect()} for k in (4, None))
    assert exact == alike
    assert found <= alike and len(found) >= 0.95 * len(alike)
    waiting = crowded.selectExpr("bands[0] AS band", "id", "id AS root", "800L AS size", "0L AS links", "marks", "true AS steady")
    pairs, _ = closest_leaders(waiting, 900, near_duplicates.COORDINATES, 0.8, 4)
    assert pairs.count() <= 4 * 800


def crowd(count):
    """Unlike texts that share a passage, and a near copy of every fifth one."""
    passage = [f"shared{i}" for i in range(60)]
    texts = [" ".join(passage + [f"own{n}x{i}" for i in range(40)]) for n in range(count)]
    return texts + [t + " end" for t in texts[4::5]]


def test_no_link_is_lost_to_texts_that_only_seem_closer(spark):
    """Signatures that say nothing about which of a bucket's texts are alike."""
    table = documents(spark, crowd(60))
    vague = near_duplicates.signatures(table).withColumn("bands", F.array(F.lit(1).cast("long"))).withColumn("marks", F.transform("marks", lambda x: F.lit(0).cast("long")))
    found = links(vague, table.select(F.col("doc_id").alias("id"), "text"), near_duplicates.shingles, 0.8, near_duplicates.COORDINATES)
    assert sorted(map(tuple, found.collect())) == [(n, 60 + n // 5) for n in range(4, 60, 5)]


def test_quality_counts(texts):
    counts = np.array(quality_rules.text_counts(pa.array(texts))).T
    for text, got in zip(texts, counts):
        w = re.findall("[^\x20\x09-\x0d]+", text or "")
        runs = [tuple(w[i : i + 5]) for i in range(len(w) - 4)]
        times = Counter(runs)
        seen = {r for r in runs if times[r] > 1}
        lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", x)]
        repeat = {j for i, r in enumerate(runs) if r in seen for j in range(i, i + 5)}
        assert got.tolist() == [len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeat)]


def test_quality_rules_judge_every_row(spark, texts):
    rows = {r.doc_id: r for r in quality_rules.judge_documents(documents(spark, texts)).collect()}
    assert set(rows) == set(range(len(texts)))
    assert not any(rows[i].kept for i in range(5)) and rows[15].kept


def kneser_ney_costs(texts):
    """Mean bits per 4-gram of each text by a modified Kneser-Ney model of all of them, one character at a time."""
    orders = [Counter(t[i : i + 4] for t in texts for i in range(len(t) - 3))]
    for _ in range(3):
        orders.append(Counter(g[1:] for g in orders[-1]))
    likely = {"": 1 / len(orders[-1])}
    for seen in reversed(orders):
        often = Counter(seen.values())
        n = [often[i] or 1 for i in range(1, 5)]
        y = n[0] / (n[0] + 2 * n[1])
        off = [min(max(i - (i + 1) * y * n[i] / n[i - 1], 0.05), most) for i, most in ((1, 0.95), (2, 1.9), (3, 2.9))]
        total, left = Counter(), Counter()
        for g, c in seen.items():
            total[g[:-1]] += c
            left[g[:-1]] += off[min(c, 3) - 1]
        likely = {g: (c - off[min(c, 3) - 1] + left[g[:-1]] * likely[g[1:]]) / total[g[:-1]] for g, c in seen.items()}
    return [float(np.mean([-np.log2(likely[t[i : i + 4]]) for i in range(len(t) - 3)] or [0])) for t in texts]


def test_costs_follow_real_characters_of_any_script(spark, monkeypatch):
    """Made-up texts of three scripts; the model is also read in several slices."""
    letters = ["абвгдежз", "漢字仮名交文", "aBc1 😀é"]
    texts = ["", "abc", *("".join(random.Random(i).choices(letters[i % 3], k=5 + 9 * i)) for i in range(12))]
    rows = spark.createDataFrame(list(enumerate(texts)), "copy long, text string")
    for grams_at_once in (perplexity.SLICE_GRAMS, 200):
        monkeypatch.setattr(perplexity, "SLICE_GRAMS", grams_at_once)
        found = {r.copy: (r.cost, r.n_grams) for r in perplexity.text_costs(rows).collect()}
        assert [found[i][1] for i in range(len(texts))] == [max(0, len(t) - 3) for t in texts]
        assert [found[i][0] for i in range(len(texts))] == pytest.approx(kneser_ney_costs(texts), abs=1e-5)


def test_copies_do_not_narrow_the_band_of_their_language(spark):
    """Half of all rows are copies of one text, and one language has two texts only."""
    rows = [(i, sentence(i, 80), "en") for i in range(40)] + [(100 + i, sentence(0, 80), "en") for i in range(60)]
    rows += [(200, sentence(200, 80), "de"), (201, sentence(201, 90), "de")]
    judged = quality_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert len(judged) == len(rows) and all(r.kept for r in judged)


def test_classifier_tells_noise_from_prose_on_held_out_rows(spark):
    rows = [(i, sentence(i, 60) if i % 2 else " ".join(f"{w}$$$" for w in sentence(i, 60).split())) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, quality int")
    scored = quality_classifier.with_scores(docs, *quality_classifier.train(docs, labels)).where(quality_classifier.held_out("doc_id")).collect()
    assert len(scored) > 50 and all((r[quality_classifier.SCORE] > 0.5) == bool(r.doc_id % 2) for r in scored)


def test_language_scores_prefer_the_target(spark, texts):
    target = spark.createDataFrame([(texts[15],), (None,)], "text string")
    score = {r.doc_id: r.score for r in language_scores.with_language_scores(documents(spark, texts), target).collect()}
    assert len(score) == len(texts) and max(score, key=score.get) == 15 and score[0] == score[1] == 0


def test_language_scores_tell_all_words_apart(spark):
    """A vocabulary of 200,000 words, each of which occurs in one or two texts."""
    texts = [" ".join(f"w{(i * 997 + n * 500) % 200_000}" for i in range(n % 7, 600)) for n in range(400)] + ["", None]
    near = texts[:40]

    def model(texts):
        words = [(t or "").split() for t in texts]
        return Counter(w for t in words for w in t), Counter(p for t in words for p in zip(t, t[1:]))

    models = [model(near), model(texts)]
    total = [sum(m[0].values()) for m in models]

    def likelihood(k, before, word):
        single, pairs = models[k]
        plain = (single[word] + 20 * (models[0][0][word] + models[1][0][word]) / sum(total)) / (total[k] + 20)
        return (pairs[before, word] + 20 * plain) / (single[before] + 20)

    got = {r.doc_id: (r.n_words, r.score) for r in language_scores.with_language_scores(documents(spark, texts), spark.createDataFrame([(t,) for t in near], "text string")).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        gains = [np.log2(likelihood(0, a, b) / likelihood(1, a, b)) for a, b in zip([None, *words], words)]
        assert got[i] == (len(words), pytest.approx(sum(gains) / max(1, len(words)), abs=1e-6))


def test_language_scores_by_example_equal_those_by_text(spark, texts):
    """Ids that repeat, are null or name no document change nothing else."""
    rows = documents(spark, [*texts, *texts[:3]]).withColumn("doc_id", F.when(F.col("doc_id") != 7, F.col("doc_id")))
    examples = spark.createDataFrame([(15,), (15,), (3,), (10**9,), (None,)], "doc_id int")
    by_text = language_scores.with_language_scores(rows, rows.where("doc_id IN (3, 15)"))
    got, expected = (sorted(map(tuple, x.fillna(-1, "doc_id").collect())) for x in (language_scores.with_scores_by_example(rows, examples), by_text))
    assert len(got) == len(texts) + 3 and [r[:2] for r in got] == [r[:2] for r in expected]
    assert [r[2] for r in got] == pytest.approx([r[2] for r in expected])
    assert language_scores.with_scores_by_example(rows.where("false"), examples).count() == 0


def test_mixture_reads_every_document_and_meets_the_limits(spark):
    rows = [(i, "w " * 10, "hot" if i < 600 else f"s{i % 4}") for i in range(1000)] + [(2000, None, None)]
    got = mixing.mixture(spark.createDataFrame(rows, "doc_id long, text string, source string"), most_repetitions=1.5, entropy_share=1.0).collect()
    assert {r.doc_id for r in got} == {r[0] for r in rows}
    tokens = {}
    for r in got:
        tokens[r.source] = tokens.get(r.source, 0) + r.mix_tokens
    assert tokens["hot"] == 6000 and all(abs(tokens[f"s{i}"] - 1500) <= 10 for i in range(4))


def test_mixture_keeps_texts_without_words(spark):
    """A source that consists mostly of empty texts, in any order."""
    rows = [(i, "w w w" if i % 50 == 0 else None if i % 2 else "", "mostly empty") for i in range(200)]
    got = mixing.mixture(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert sorted(r.doc_id for r in got) == list(range(200))


def test_mixed_documents_keep_columns_of_any_name(spark):
    names = ["before", "readings", "relative", "source_tokens", "tokens", "_mix_source", "mix_epoch", "mix_tokens"]
    rows = spark.createDataFrame([(i, "w w", f"s{i % 2}") for i in range(20)], "doc_id long, text string, source string")
    rows = rows.select("*", *((F.col("doc_id") * 10 + n).alias(name) for n, name in enumerate(names)))
    got = mixing.mixed_documents(rows)
    assert got.columns == rows.columns and set(map(tuple, got.collect())) == set(map(tuple, rows.collect()))
    assert set(names[:6]) < set(mixing.mixture(rows).columns)


def test_shards_keep_their_limit(spark, texts):
    limit = 5000
    got = sharding.with_shards(documents(spark, texts * 3).selectExpr("doc_id", "text", "'x' AS shard"), limit).collect()
    assert len(got) == 3 * len(texts)
    sizes = {}
    for r in got:
        sizes.setdefault(r.shard, []).append(len((r.text or "").encode()))
    assert all(sum(s) <= limit or max(s) > limit for s in sizes.values())
    assert not any(a != b and b.startswith(a) for a in sizes for b in sizes)
