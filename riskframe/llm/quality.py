"""Quality classifier: perplexity under a Kneser-Ney model of trusted text.

Documents that are labelled good train a model of pairs of words with
modified Kneser-Ney smoothing: seen pairs give up one of three discounts by
their count, and what they give up goes to the single words, which count in
how many different places they occurred. Words that trusted text never uses
are spelled by the same kind of model over trigrams of bytes. A document is
rejected when its perplexity is above a high quantile of the trusted documents
of its language, or when that of its spelling alone is: word pairs forgive a
known word in any place, while spelling sees where capitals and signs belong.

The table of words and pairs grows with the trusted text and is never gathered
in one place: the words and pairs of each document are counted and joined with
it in shards. Only grams that make up at least one in ``HOT`` of the trusted
text, which are few whatever the corpus, are looked up where the documents
lie, so that no shard has to serve them, and a bitmap there leaves out most grams
that no shard has. Pairs, which are by far the most, are counted and looked up in a
few parts, and each part leaves the disks before the next. The spelling model stays
below 2^24 entries and is handed to every worker.

A trusted document is scored without the words and pairs that only it has, so
that its perplexity compares with that of documents the model does not know.

Defined cases: a null or empty text has no perplexity and is rejected; a null
language is a language of its own; a language without trusted text is held to
the quantile over all of it, and one with few trusted documents moves from the
looser of the two towards its own as they become more; without any trusted text nothing but empty
texts is rejected; an id with several labels is trusted if all of them are
good; repeated rows count as often as they come; an empty table gives an empty
result.
"""

from __future__ import annotations

from contextlib import ExitStack
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from riskframe.llm.byte_contexts import ContextTable, gram_counts
from riskframe.llm.packed import MOST_SHARDS, names, shard_column, sums
from riskframe.llm.tables import brief_shuffles, held, shared, small_batches, stored
from riskframe.llm.word_pairs import (
    COUNTED, DEPTH, FOLLOWERS, PAIR_ROWS, WORD_ROWS, KnownGrams, corrections, count_pairs, document_pairs, document_words, followers,
    pair_column, total_pairs,
)

#: Grams with at least this part of the trusted text are looked up without a join.
HOT = 1 << 20
#: Parts in which pairs are counted and looked up. More parts need less disk, but read the texts more often.
PARTS = 4
#: The same while pairs are only counted for what they tell of words, when no document is looked up yet.
WORD_PARTS = 2
#: Bytes of text whose words and pairs make a shard.
SHARD_BYTES = 1 << 23
#: Shards of a small corpus, so that all workers have some.
FEWEST_SHARDS = 64
#: Up to so many ids of trusted documents are handed to every worker, so that no text is shuffled to meet them.
IDS_SENT = 1 << 24
#: Most bits of the filter that keeps grams which the model doesn't know out of the shuffle.
FILTER_BITS = 1 << 29
#: With so many trusted documents above it, a language's own quantile makes half of its limit.
ABOVE = 2
#: Every context passes something on, so that no text is impossible.
LEAST_DISCOUNT = 0.1


def _discounts(counts: DataFrame) -> list[float]:
    """What an n-gram seen once, twice or more often gives up."""
    return _given_up(*counts.agg(*[F.count_if(F.col("n") == i) for i in (1, 2, 3, 4)]).first())


def _given_up(*seen: int | None) -> list[float]:
    """The discounts by how many n-grams were seen once, twice, three and four times."""
    n1, n2, n3, n4 = (float(x or 0) for x in seen)
    y = n1 / (n1 + 2 * n2) if n1 else 0.5
    pairs = ((1, n1, n2), (2, n2, n3), (3, n3, n4))
    return [min(max(i - (i + 1) * y * more / n if n else i * 0.5, LEAST_DISCOUNT), float(i)) for i, n, more in pairs]


def kneser_ney(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Smoothed probabilities of seen n-grams and the share each context passes on.

    ``counts`` has ``context`` (of ``DEPTH`` bytes), ``byte`` and ``n``. Returns
    (``size``, ``context``, ``byte``, ``p``) and (``size``, ``context``,
    ``rest``) for contexts of every size.
    """
    tables = [counts.select("context", "byte", "n")]
    for size in range(DEPTH - 1, -1, -1):
        shorter = F.col("context") % (1 << 8 * size)
        tables.append(tables[-1].groupBy(shorter.alias("context"), "byte").agg(F.count("*").alias("n")))
    probabilities, rests, below = [], [], None
    for size, table in enumerate(reversed(tables)):
        one, two, more = _discounts(table)
        given = F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)
        contexts = table.groupBy(F.col("context").alias("after")).agg(
            F.sum("n").alias("total"), (F.sum(given) / F.sum("n")).alias("rest")
        )
        rows = table.join(contexts, F.col("context") == F.col("after"))
        if below is None:
            rows = rows.withColumn("lower", F.lit(1 / 256))
        else:
            suffix = F.col("context") % (1 << 8 * (size - 1))
            lower = below.select(F.col("context").alias("suffix"), F.col("byte").alias("next"), F.col("p").alias("lower"))
            rows = rows.join(lower, (suffix == F.col("suffix")) & (F.col("byte") == F.col("next")))
        p = (F.col("n") - given) / F.col("total") + F.col("rest") * F.col("lower")
        below = rows.select("context", "byte", p.alias("p"))
        probabilities.append(below.withColumn("size", F.lit(size)))
        rests.append(contexts.select(F.col("after").alias("context"), "rest", F.lit(size).alias("size")))
    for other, rest in zip(probabilities[1:], rests[1:], strict=True):
        probabilities[0], rests[0] = probabilities[0].unionByName(other), rests[0].unionByName(rest)
    return probabilities[0], rests[0]


def perplexity_table(probabilities: DataFrame, rests: DataFrame) -> ContextTable:
    """The model as a table over contexts, with n-grams never seen filled in from shorter ones."""
    p, rest = probabilities.toPandas(), rests.toPandas()
    after = np.full((1, 256), 1 / 256)
    for size in range(DEPTH + 1):
        mine, passed = p[p["size"] == size], rest[rest["size"] == size]
        contexts = np.sort(passed["context"].to_numpy())
        share = passed.set_index("context")["rest"].loc[contexts].to_numpy()
        if size == DEPTH:
            # Contexts that were never seen keep the row of their last byte.
            rows = (np.arange(1 << 8 * DEPTH) & 255).astype(np.int32)
            rows[contexts] = len(after) + np.arange(len(contexts))
            table = np.concatenate((after, share[:, None] * after[contexts & 255]))
            at = rows[mine["context"].to_numpy()]
        else:
            below = after if size == 0 else np.repeat(after, 256, 0)
            scale = np.ones(len(below))
            scale[contexts] = share
            table, at = scale[:, None] * below, mine["context"].to_numpy()
        table[at, mine["byte"].to_numpy()] = mine["p"]
        after = table
    return ContextTable(DEPTH, rows, -np.log2(after).astype(np.float32).reshape(-1, 1))


def _trusted_ids(labels: DataFrame, id_col: str, quality_col: str) -> DataFrame:
    return labels.groupBy(F.col(id_col).alias("trusted_id")).agg(F.min(quality_col).alias("least")).where("least = 1").drop("least")


def _discounted(n, discounts: list[float]):
    one, two, more = discounts
    return F.when(n == 1, one).when(n == 2, two).otherwise(more)


def _packed_pairs(texts: DataFrame, part: int, parts: int, shards: int) -> GroupedData:
    """The pairs of one part in ``texts``, counted and packed in shards."""
    return texts.select("text").mapInArrow(lambda batches: count_pairs(batches, part, parts, shards), COUNTED).groupBy("shard")


def _followers(texts: DataFrame, part: int, shards: int) -> DataFrame:
    """Per word its ``total`` count, its pairs with next words, also by count, and in how many ``places`` it occurs.

    Every word is followed by another, so its count as a word is that as a context.
    """
    packed = _packed_pairs(texts, part, WORD_PARTS, shards).applyInArrow(followers, FOLLOWERS)
    return sums(packed, FOLLOWERS.replace("shard int, ", "").replace("array<long>", "double").replace("word double", "word long"))


def _added(followers: DataFrame) -> DataFrame:
    return followers.groupBy("word").agg(*[F.sum(c).cast("long").alias(c) for c in followers.columns[1:]])


def _word_values(followers: DataFrame) -> tuple[DataFrame, list[float], float]:
    """Probability and what is passed on for each word, the discounts of pairs, and the bits that announce a new word."""
    of_pairs = _given_up(*followers.agg(*[F.sum(c) for c in ("one", "two", "three", "four")]).first())
    places = followers.withColumn("n", F.col("places"))
    # Every known word keeps something, so that it is never impossible.
    of_words = _discounts(places)
    kept = lambda n: n - F.least(_discounted(n, of_words), n - LEAST_DISCOUNT)
    n = F.col("n")
    total, left = places.agg(F.sum("n"), F.sum(n - kept(n))).first()
    once, twice, more = of_pairs
    passed = once * F.col("one") + twice * F.col("two") + more * (F.col("after") - F.col("one") - F.col("two"))
    fewer = F.greatest(n - 1, F.lit(1))
    values = places.select("word", "total", passed.alias("passed"), (kept(n) / total).alias("p"), (kept(fewer) / total).alias("p_less"))
    return values, of_pairs, -float(np.log2(left / total))


def _word_costs(values: DataFrame, new_word: float) -> DataFrame:
    """``gram``, count ``n``, ``cost`` and ``less`` of all words.

    A text costs as much as if all its words were new and spelled; each known word
    replaces that by its own cost, which includes that of being followed by an
    unexpected word. ``less`` is the cost if the word had been seen once less.
    """
    cost = lambda p: (-F.log2(p) - F.log2(F.col("passed") / F.col("total")) - new_word).cast("float")
    return values.select(F.col("word").alias("gram"), F.col("total").alias("n"), cost("p").alias("cost"), cost("p_less").alias("less"))


def _pair_costs(pairs: DataFrame, values: DataFrame, discounts: list[float]) -> DataFrame:
    """The same for pairs: each known pair takes off what it makes less surprising."""
    n = F.col("n")
    # Each word has one row there, so looking it up in a hash table saves sorting the pairs.
    before = values.select(F.col("word").alias("context"), "passed").hint("shuffle_hash")
    after = values.select("word", "p", "p_less").hint("shuffle_hash")
    known = pairs.join(before, F.col("before") == F.col("context")).join(after, "word")
    cost = lambda n, p: (-F.log2(1 + (n - _discounted(n, discounts)) / (F.col("passed") * F.col(p)))).cast("float")
    fewer = F.greatest(n - 1, F.lit(1))
    return known.select(pair_column("before", "word").alias("gram"), "n", cost(n, "p").alias("cost"), cost(fewer, "p_less").alias("less"))


def known_bits(grams: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Two bitmaps with the last bits of each ``gram`` set, and of each with ``n`` above 1: what they lack, the table lacks too.

    They have 8 to 16 bits for each gram, up to ``FILTER_BITS``; beyond that more unknown
    grams are shuffled in vain.
    """
    bits = 1 << min(max(15, (8 * grams.count()).bit_length()), FILTER_BITS.bit_length() - 1)
    at = F.col("gram").bitwiseAND(F.lit(bits - 1))
    inside = at.bitwiseAND(F.lit(32767))
    pages = grams.groupBy(F.shiftright(at, 15).alias("page")).agg(
        F.bitmap_construct_agg(inside).alias("once"), F.bitmap_construct_agg(F.when(F.col("n") > 1, inside)).alias("twice")
    )
    once, twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
    for page in pages.toLocalIterator():
        place = slice(page["page"] * 4096, (page["page"] + 1) * 4096)
        once[place], twice[place] = np.frombuffer(page["once"], np.uint8), np.frombuffer(page["twice"], np.uint8)
    return once, twice


def _corrected(docs: DataFrame, model: DataFrame, least: float, shards: int, find, schema: str, keep) -> DataFrame:
    """``key`` and sums of ``bits`` and what else ``find`` tells of each text, once ``model`` has corrected them.

    ``find`` gets batches of ``docs`` and the ``KnownGrams`` of the model; ``keep`` stores the result.
    """
    hot = model.where(F.col("n") >= least).toArrow().sort_by("gram")
    cold = model.where(F.col("n") < least)
    known = KnownGrams(tuple(hot[c].to_numpy() for c in ("gram", "n", "cost", "less")), *known_bits(model))
    with shared(docs.sparkSession, known) as known:
        found = docs.mapInArrow(lambda batches: find(batches, known.value), schema)
        table = cold.select(shard_column("gram", shards).alias("shard"), "gram", "n", "cost", "less")
        measures = [c for c in names(schema) if c in ("bits", "spelled", "size")]
        changes = "shard int, key array<long>, " + ", ".join(f"{c} array<float>" for c in measures)
        changed = table.groupBy("shard").cogroup(found.groupBy("shard")).applyInArrow(
            lambda model, found: corrections(model, found, changes), changes
        )
        return keep(sums(changed, "key long, " + ", ".join(f"{c} double" for c in measures)), "text_bits")


def _scores(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """``key`` and, for each byte, ``perplexity`` and ``spelling``, which leaves out all words.

    ``docs`` has ``key``, ``trusted`` and ``text``. What only a trusted text itself has taught
    doesn't count for it. Pairs are counted and looked up in ``PARTS``
    parts, one after the other, and what a part has stored is removed before the next.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0]
    shards = min(max(size // SHARD_BYTES, FEWEST_SHARDS), MOST_SHARDS)
    with ExitStack() as kept:
        keep = lambda df, name: kept.enter_context(held(df, name))
        with held(gram_counts(texts, "text", "model", depth=DEPTH), "trusted_grams") as counts:
            spelling = perplexity_table(*kneser_ney(counts))
        with ExitStack() as parts:
            counted = [parts.enter_context(held(_followers(texts, part, shards), "followers")) for part in range(WORD_PARTS)]
            words = keep(_added(reduce(DataFrame.unionByName, counted)), "trusted_words")
        values, discounts, new_word = _word_values(words)
        least = words.agg(F.sum("total")).first()[0] / HOT
        with shared(spark, spelling) as spelling:
            by_word = lambda batches, known: document_words(batches, known, shards, spelling.value, new_word)
            found = [_corrected(docs, _word_costs(values, new_word), least, shards, by_word, WORD_ROWS, keep)]
        for part in range(PARTS):
            by_pair = lambda batches, known, part=part: document_pairs(batches, known, shards, part, PARTS)
            pairs = _packed_pairs(texts, part, PARTS, shards).applyInArrow(total_pairs, "before long, word long, n long")
            with held(_pair_costs(pairs, values, discounts), "pair_costs") as model:
                found.append(_corrected(docs, model, least, shards, by_pair, PAIR_ROWS, keep))
        rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), found)
        total = rows.groupBy("key").agg(*[F.sum(c).alias(c) for c in ("bits", "spelled", "size")])
        # Words also tell where a text ends, which is two line feeds more to predict.
        each = lambda bits, more, name: F.pow(F.lit(2.0), F.col(bits) / (F.col("size") + more)).alias(name)
        return stored(total.select("key", each("bits", DEPTH, "perplexity"), each("spelled", 0, "spelling")), "scores")


def _limit(trusted: DataFrame, measure: str, quantile: float):
    """The limit of ``measure`` for each ``lang``, as a column.

    A language's own quantile counts the more, the more trusted documents lie above
    it; the rest of its limit is the looser of its own and the general one.
    """
    at = F.percentile_approx(measure, quantile, 10_000).alias("limit")
    general = trusted.agg(at).first()["limit"]
    limit = F.lit(general)
    for lang, own, n in sorted(trusted.groupBy("lang").agg(at, F.count("*")).collect(), key=str):
        above = n * (1 - quantile)
        part = above**2 / (above**2 + ABOVE**2)
        limit = F.when(F.col("lang").eqNullSafe(F.lit(lang)), part * own + (1 - part) * max(own, general)).otherwise(limit)
    return limit


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    quantile: float = 0.995,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    quality_col: str = "quality",
) -> tuple[DataFrame, object]:
    """Perplexity and limit of each document, and the test that a good document passes.

    The first result has ``doc_id``, ``lang``, ``perplexity``, ``threshold``,
    ``spelling``, ``spelling_threshold`` and ``accepted``. The second is a condition on the rows of ``docs``, for
    filtering whole documents.
    """
    trusted = stored(_trusted_ids(labels, id_col, quality_col), "trusted_ids")
    if trusted.count() <= IDS_SENT:
        trusted = F.broadcast(trusted)
    texts = docs.where(F.length(text_col) > 0).select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    texts = texts.join(trusted, F.col("doc_id") == F.col("trusted_id")).select("text", F.lit("all").alias("model"))
    # Rows with the same key are alike in all that counts here.
    key = F.xxhash64(*[part for c in (id_col, lang_col, text_col) for part in (F.col(c), F.col(c).isNull())])
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.col(lang_col).alias("lang"), key.alias("row_key"), (F.length(text_col) > 0).alias("filled")
    )
    if texts.isEmpty():
        one, endless = F.when(F.col("filled"), F.lit(1.0)), F.lit(float("inf"))
        scored = rows.withColumns({"perplexity": one, "spelling": one})
        limits = {"threshold": endless, "spelling_threshold": endless}
    else:
        filled = docs.where(F.length(text_col) > 0).select(F.col(id_col).alias("doc_id"), key.alias("key"), F.col(text_col).alias("text"))
        filled = filled.join(trusted, F.col("doc_id") == F.col("trusted_id"), "left")
        with brief_shuffles(docs.sparkSession), small_batches(docs.sparkSession):
            scores = _scores(filled.select("key", F.col("trusted_id").isNotNull().alias("trusted"), "text"), texts)
        rows = rows.join(trusted, F.col("doc_id") == F.col("trusted_id"), "left")
        known = F.col("trusted_id").isNotNull()
        scored = rows.join(scores, F.col("row_key") == F.col("key"), "left").select(
            "doc_id", "lang", "row_key", known.alias("known"), "perplexity", "spelling"
        )
        scored = stored(scored, "perplexities")
        known = scored.where("known and perplexity is not null")
        limits = {"threshold": _limit(known, "perplexity", quantile), "spelling_threshold": _limit(known, "spelling", quantile)}
    passed = (F.col("perplexity") <= F.col("threshold")) & (F.col("spelling") <= F.col("spelling_threshold"))
    report = scored.withColumns(limits).withColumn("accepted", F.coalesce(passed, F.lit(False)))
    accepted = key.isin(report.where("accepted").select("row_key"))
    measures = ["perplexity", "threshold", "spelling", "spelling_threshold", "accepted"]
    return report.select("doc_id", F.col("lang").alias(lang_col), *measures), accepted
