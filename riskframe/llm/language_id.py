"""Language identification by prediction by partial matching (PPM).

For every language, a tree of byte contexts holds what followed each context
in texts of that language. A byte that was seen after the longest context is
predicted from its count there; otherwise an escape probability leads to the
next shorter context, down to a uniform guess, and bytes that the longer
context has already ruled out are left out. The counts are frozen after
training, so the code length of a text is exact, and the language under which
a text is shortest wins.

Contexts are at most ``DEPTH`` bytes long, which bounds a language's tree at
2^16 contexts whatever the corpus.

Defined cases: a null text and one without a letter are ``und`` with score 0,
as is everything if no language was learned; null languages and null or empty
texts teach nothing; ties go to the language that sorts first; repeated rows
count as often as they come; other columns are not read. An empty table gives
an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.byte_contexts import ContextTable, gram_counts
from riskframe.llm.tables import free_name

DEPTH = 2
UNKNOWN = "und"


def _predict(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probabilities after contexts with these counts, given those after the shorter contexts."""
    seen = counts > 0
    distinct, total = seen.sum(-1, keepdims=True), counts.sum(-1, keepdims=True)
    left = np.where(seen, 0, shorter)
    rest = left.sum(-1, keepdims=True)
    escape = np.where(rest > 0, distinct / np.maximum(total + distinct, 1), 0)
    found = np.where(seen, counts * (1 - escape) / np.maximum(total, 1), escape * left / np.where(rest > 0, rest, 1))
    return np.where(total > 0, found, shorter)


def context_tree(counts: pd.DataFrame, languages: list[str]) -> ContextTable:
    """Code lengths of all bytes after all seen contexts, from ``grp``, ``context``, ``byte`` and ``n``."""
    contexts, row = np.unique(counts["context"].to_numpy(), return_inverse=True)
    rows = np.zeros(1 << 8 * DEPTH, np.int32)
    lasts = np.arange(256)
    # Rows 0 to 255 serve unseen contexts by their last byte, the rest the seen ones.
    rows[:] = np.arange(len(rows)) & 255
    rows[contexts] = 256 + np.arange(len(contexts))
    bits = np.empty((256 + len(contexts), 256, len(languages)), np.float32)
    for at, language in enumerate(languages):
        mine = (counts["grp"] == language).to_numpy()
        long = np.zeros((len(contexts), 256))
        np.add.at(long, (row[mine], counts["byte"].to_numpy()[mine]), counts["n"].to_numpy()[mine])
        short = np.zeros((256, 256))
        np.add.at(short, contexts & 255, long)
        after_none = _predict(short.sum(0), np.full(256, 1 / 256))
        after_one = _predict(short[lasts], np.broadcast_to(after_none, short.shape))
        after_two = _predict(long, after_one[contexts & 255])
        bits[..., at] = -np.log2(np.concatenate((after_one, after_two)))
    return ContextTable(DEPTH, rows, bits.reshape(-1, len(languages)))


def identify_language(
    docs: DataFrame, is_training, *, text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the probability of that language among those learned.

    Learns from the rows for which the column ``is_training`` is true.
    """
    labelled = docs.where(is_training & F.col(lang_col).isNotNull())
    counts = gram_counts(labelled, text_col, lang_col, depth=DEPTH).toPandas()
    languages = sorted(counts["grp"].unique().tolist())
    predicted = "struct<lang_pred:string,score:double>"
    if languages:
        tree = docs.sparkSession.sparkContext.broadcast(context_tree(counts, languages))

        @F.arrow_udf(predicted)
        def shortest(text: pa.Array) -> pa.Array:
            bits = tree.value.cost(text)
            best = bits.argmin(1)
            score = 1 / np.exp2(bits.min(1, keepdims=True) - bits).sum(1)
            return pa.StructArray.from_arrays(
                [pa.array(np.array(languages, object)[best], pa.string()), pa.array(score)], names=["lang_pred", "score"]
            )

        found = shortest(F.col(text_col))
    else:
        found = F.lit(None).cast(predicted)
    unknown = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    has_letter = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    result = F.when(has_letter, F.coalesce(found, unknown)).otherwise(unknown)
    found = free_name(docs, "found")
    return docs.withColumn(found, result).withColumns(
        {"lang_pred": F.col(found).lang_pred, "score": F.col(found).score}
    ).drop(found)
