"""Language, quality, secrets and source mixing on small made-up corpora."""

from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskframe.llm import language_id, mixing, packed, quality, secret_scan, word_pairs

LETTERS = {"aa": "abcde", "bb": "vwxyzé"}


def _prose(rng, letters, n):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(n)) + "."


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng = random.Random(2)
    rows = [(i, _prose(rng, LETTERS[lang], rng.randint(2, 60)), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    odd = [(900, None, "aa"), (901, "", "bb"), (902, "123 !", "aa"), (903, _prose(rng, "abc", 9), None), (None, "vvxx", "bb")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    found = language_id.identify_language(docs, F.coalesce(F.col("doc_id") % 3 != 0, F.lit(True))).collect()
    assert len(found) == len(rows) + len(odd)
    by_id = {r.doc_id: r for r in found}
    assert all(by_id[i].lang_pred == lang for i, _, lang in rows)
    assert [by_id[i].lang_pred for i in (900, 901, 902, 903, None)] == ["und", "und", "und", "aa", "bb"]
    assert all(0 <= r.score <= 1 for r in found)
    nothing = language_id.identify_language(docs, F.lit(False)).select("lang_pred", "score").distinct().collect()
    assert nothing == [("und", 0.0)]


def test_context_tree_gives_probabilities():
    import pandas as pd

    rng = np.random.default_rng(1)
    counts = pd.DataFrame({"context": rng.integers(0, 1 << 16, 500), "byte": rng.integers(0, 256, 500), "n": rng.integers(1, 9, 500)})
    counts = counts.drop_duplicates(["context", "byte"]).assign(grp="aa")
    bits = language_id.context_tree(counts, ["aa"]).bits.reshape(-1, 256)
    assert np.allclose(np.exp2(-bits.astype(float)).sum(1), 1, atol=1e-4)


def test_quality_rejects_what_does_not_read_like_trusted_text(spark):
    rng = random.Random(4)
    good = [(i, _prose(rng, "abcde", 40), "aa") for i in range(80)]
    bad = [(100 + i, "".join(rng.choice("QXZ#$%&") for _ in range(200)), "aa") for i in range(10)]
    odd = [(200, None, "aa"), (201, "", None), (202, _prose(rng, "abcde", 40), None)]
    docs = spark.createDataFrame(good + bad + odd, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(60)] + [(100, 0), (0, 1), (None, 1)], "doc_id long, quality int")
    report, accepted = quality.score_quality(docs, labels)
    passed = {r.doc_id for r in report.where("accepted").collect()}
    assert passed == {r.doc_id for r in docs.where(accepted).collect()}
    assert len(passed & set(range(80))) >= 76 and 202 in passed
    assert not passed & {*range(100, 110), 200, 201}
    report, _ = quality.score_quality(docs, labels.where("false"))
    assert report.where("accepted").count() == len(good) + len(bad) + 1


def test_smoothed_probabilities_sum_to_one(spark):
    rng = random.Random(6)
    grams = {(rng.randrange(1 << 16), rng.randrange(256)): rng.choice([1, 1, 1, 2, 2, 3, 4, 9]) for _ in range(400)}
    counts = spark.createDataFrame([(c, b, n) for (c, b), n in grams.items()], "context long, byte int, n long")
    bits = quality.perplexity_table(*quality.kneser_ney(counts)).bits.reshape(-1, 256)
    assert np.allclose(np.exp2(-bits.astype(float)).sum(1), 1, atol=1e-4)


def test_secrets_are_kept_and_false_positives_go(spark):
    # The credentials are made up for this test.
    rng = random.Random(8)
    key = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(40))
    word = lambda: "".join(rng.choice(["ther", "ing", "tion", "and"]) for _ in range(6))
    rows = [(i, f'the token = "{key()}" and {word()} here') for i in range(60)] + [(None, None), (70, ""), (71, "short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = secret_scan.candidates(docs)
    labelled = found.drop("doc_id").withColumn("is_secret", F.col("value").rlike("^[0-9a-f]{40}$").cast("int"))
    kept = secret_scan.scan_secrets(docs, labelled).collect()
    assert sorted(r.value for r in kept) == sorted(t.split('"')[1] for _, t in rows[:60])
    assert secret_scan.scan_secrets(docs, labelled.where("false")).count() == found.count() >= 120


def test_targets_stop_at_the_limit_and_the_rest_is_shared(spark):
    def targets(*sizes):
        sources = spark.createDataFrame(list(zip("abc", sizes)), "source string, source_size long")
        found = mixing.token_targets(mixing.weigh_sources(sources, (5, 2, 1)), 3)
        return [r.target for r in found.orderBy("source").collect()]

    assert targets(10, 100, 1000) == [30, 300, 780]
    assert targets(0, 0) == [0, 0]


def test_sources_take_the_weights_in_turn_with_null_last(spark):
    names = ["b", None, "Z", "é", "a"]
    sources = spark.createDataFrame([(n, 1) for n in names], "source string, source_size long")
    found = {r.source: (r.source_no, r.weight) for r in mixing.weigh_sources(sources, (5, 2, 1)).collect()}
    assert found == {"Z": (0, 5), "a": (1, 2), "b": (2, 1), "é": (3, 5), None: (4, 2)}


def test_rates_are_the_closest_to_one_that_meet_the_targets(spark):
    rng, cap = np.random.default_rng(3), np.log(3)
    sizes = {i: np.unique(np.append(rng.lognormal(4, 2, 60).astype(int) + 1, 90_000)) for i in range(5)}
    goals = {i: share * int(s.sum()) for (i, s), share in zip(sizes.items(), (0.01, 0.6, 1.0, 2.2, 3.0))}
    counts = spark.createDataFrame([(i, int(x), 2) for i, s in sizes.items() for x in s], "source_no long, size long, n long")
    sources = [(i, 2 * int(s.sum()), 2.0 * goals[i]) for i, s in sizes.items()]
    found = mixing.balance(counts, spark.createDataFrame(sources, "source_no long, source_size long, target double"), 3).collect()
    for row in found:
        size = sizes[row.source_no]
        low, high = -10.0, 2.0
        for _ in range(200):
            middle = (low + high) / 2
            few = (size * np.exp(np.minimum(cap, middle * size))).sum() < goals[row.source_no]
            low, high = (middle, high) if few else (low, middle)
        rates = np.exp(np.minimum(cap, row.multiplier * size))
        assert rates @ size == pytest.approx(goals[row.source_no], rel=1e-6)
        assert rates == pytest.approx(np.exp(np.minimum(cap, high * size)), abs=1e-3)


def test_mix_meets_targets_with_whole_copies(spark):
    rng = random.Random(9)
    sources = ["b", "a", None, "Z", "é"]
    rows = [(i, " ".join(["w"] * rng.randint(0, 80)), rng.choice(sources), 0) for i in range(600)] + [(7, "again", "a", 0), (601, None, "b", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int")
    mixed = mixing.mix_sources(docs)
    first = mixed.collect()
    assert len(first) == len(rows) and sorted(first, key=str) == sorted(mixing.mix_sources(docs).collect(), key=str)
    assert all(r.taken == r.copies * r.size and 0 <= r.copies <= 3 for r in first)
    sums = mixed.groupBy("source_size", "target").agg(F.sum("taken").alias("taken"), F.sum("size").alias("size")).collect()
    assert len(sums) == 5 and all(abs(r.taken - r.target) <= 2 and r.size == r.source_size for r in sums)
    once = docs.dropDuplicates(["doc_id"])
    plan = mixing.mix_sources(once)
    repeated = mixing.repeat_documents(once, plan)
    assert repeated.columns == docs.columns and repeated.count() == plan.agg(F.sum("copies")).first()[0]


def test_shrinking_sources_lose_long_documents_and_rows_with_one_id_share_its_copies(spark):
    rows = [(None, "w " * (1 + i % 40), "a") for i in range(400)] + [(i, "w " * (1 + i % 40), "b") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs, weights=(1, 1)).cache()
    short, long = (mixed.where("doc_id is not null").where(c).agg(F.avg("copies")).first()[0] for c in ("size < 10", "size > 30"))
    assert short > long + 0.1
    copies = mixed.where("doc_id is null").agg(F.sum("copies")).first()[0]
    assert mixing.repeat_documents(docs, mixed).where("doc_id is null").count() == pytest.approx(copies, rel=0.1)


@pytest.mark.parametrize("schema", ["doc_id long, text string, lang string, source string"])
def test_empty_tables(spark, schema):
    none = spark.createDataFrame([], schema)
    assert mixing.mix_sources(none).isEmpty()
    assert language_id.identify_language(none, F.lit(True)).isEmpty()
    assert quality.score_quality(none, spark.createDataFrame([], "doc_id long, quality int"))[0].isEmpty()
    assert secret_scan.candidates(none).isEmpty()


def test_quality_sees_words_and_not_only_their_spelling(spark):
    rng = random.Random(12)
    words = ["".join(rng.choice("abcde") for _ in range(6)) for _ in range(400)]
    after = {w: rng.sample(words, 3) for w in words}

    def chain(n):
        found = [rng.choice(words)]
        while len(found) < n:
            found.append(rng.choice(after[found[-1]]))
        return " ".join(found)

    good = [(i, chain(60), "aa") for i in range(300)]
    # Made up for the test: the same words, but one of them repeated or all in any order.
    bad = [(1000 + i, " ".join([w] * 60), "aa") for i, w in enumerate(words[:20])]
    bad += [(1100 + i, " ".join(rng.choices(words, k=60)), "aa") for i in range(20)]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(200)], "doc_id long, quality int")
    passed = {r.doc_id for r in quality.score_quality(docs, labels)[0].where("accepted").collect()}
    assert len(passed & set(range(200, 300))) >= 95
    assert not passed & {i for i, _, _ in bad}


@pytest.mark.parametrize("hot", [1, quality.HOT])
def test_perplexity_follows_from_the_counts_of_words_and_pairs(spark, monkeypatch, hot):
    monkeypatch.setattr(quality, "HOT", hot)
    rng = random.Random(13)
    texts = [" ".join(rng.choice(["ab", "cd", "ef", "gh", "ij", "kl"]) for _ in range(9)) for _ in range(12)]
    docs = spark.createDataFrame([(i, t, "aa") for i, t in enumerate([*texts, texts[3][:11]])], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(12)], "doc_id long, quality int")
    found = {r.doc_id: r.perplexity for r in quality.score_quality(docs, labels)[0].collect()}[12]

    cut = lambda t: ["\n", *[w + " " for w in t.split()[:-1]], t.split()[-1] + "\n", "\n"]
    pairs = Counter(p for t in texts for p in pairwise(cut(t)))
    places = Counter(w for _, w in pairs)

    def discount(counts):
        n1, n2, n3, n4 = (sum(n == i for n in counts.values()) for i in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2) if n1 else 0.5
        d = [max(i - (i + 1) * y * m / n, 0.1) if n else i / 2 for i, n, m in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
        return lambda n: min(d[min(n, 3) - 1], min(n, 3))

    of_pair, of_word = discount(pairs), discount(places)
    bits = 0
    for before, word in pairwise(cut(texts[3][:11])):
        after = {w: n for (b, w), n in pairs.items() if b == before}
        p = (places[word] - min(of_word(places[word]), places[word] - 0.1)) / len(pairs) * sum(map(of_pair, after.values())) / sum(after.values())
        if word in after:
            p += (after[word] - of_pair(after[word])) / sum(after.values())
        bits -= np.log2(p)
    assert found == pytest.approx(2 ** (bits / 13), rel=1e-5)


def test_shards_hand_on_few_rows_however_many_shards_there_are():
    rng, shards = np.random.default_rng(17), 4000
    key, gram = rng.integers(0, 1 << 60, 5000).repeat(2), rng.integers(0, 1 << 60, 10_000)
    columns = [gram, key, np.zeros(len(key), bool), gram, np.zeros(len(key), np.int32), np.full(len(key), 1.5, np.float32)]
    found = pa.Table.from_batches(packed.pack(iter([tuple(columns)]), shards, word_pairs.PAIR_ROWS))
    changed = word_pairs.corrections(pa.table({}), found, "shard int, key array<long>, bits array<float>")
    assert len(changed) <= packed.GROUPS
    keys, bits = packed.unpack(changed)
    assert sorted(keys) == sorted(set(key)) and set(bits) == {3.0}


def test_quality_leaves_no_table_of_its_model_behind(spark):
    rng = random.Random(15)
    docs = spark.createDataFrame([(i, _prose(rng, "abcde", 20), "aa") for i in range(30)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(20)], "doc_id long, quality int")
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    tables = lambda: {p.parent for p in Path(base.removeprefix("file:")).glob("riskframe/*/*/*.parquet")}
    before = tables()
    assert quality.score_quality(docs, labels)[0].count() == 30
    assert {p.parent.name for p in tables() - before} <= {"trusted_ids", "scores", "perplexities"}


def test_quality_takes_its_model_back_from_the_workers(spark):
    rng = random.Random(16)
    docs = spark.createDataFrame([(i, _prose(rng, "abcde", 20), "aa") for i in range(30)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(20)], "doc_id long, quality int")
    sent = lambda: set(Path(spark.sparkContext._temp_dir).iterdir())
    before = sent()
    assert quality.score_quality(docs, labels)[0].count() == 30
    assert not sent() - before


def test_few_trusted_documents_do_not_set_a_limit_of_their_own(spark):
    rng = random.Random(14)
    rows = [(i, _prose(rng, "abcde", 40), "aa" if i < 300 else "bb") for i in range(340)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(302)], "doc_id long, quality int")
    report, _ = quality.score_quality(docs, labels)
    assert report.where("lang = 'bb' and accepted").count() >= 38


def test_candidates_are_found_whatever_stands_around_them(spark):
    # The credentials are made up for this test.
    key = "0a1b2c3d4e" * 4
    around = ["https://user:{}@host", "{}\\n", "„{}“", "« {} »", "密码{}。", "^{}^", "It is {}.", "{}"]
    rows = [(i, text.format(key)) for i, text in enumerate(around)] + [(50, "password = hunter2"), (51, "a hunter2 ... . é")]
    found = secret_scan.candidates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.value) for r in found) == [(i, key) for i in range(len(around))] + [(50, "hunter2")]
