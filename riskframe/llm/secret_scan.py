"""Secret scan with a random forest that removes false positives.

Long runs of key characters are candidates, whatever stands around them, and
so are shorter ones right after a credential's name. A forest trained on labelled
findings then tells credentials from long words, numbers, paths and the like
by length, transitions between kinds of characters, how much of the run
dictionary words cover, whether it looks like a path, and the words around it.
Everything runs in Spark's own expressions and its random forest.

The dictionary is made of the most frequent short words next to candidates
over all documents. At most ``max_findings`` labelled findings train the
forest, spread evenly by hash.

Defined cases: a null text has no candidates; a null id is carried along; a
candidate that occurs several times is reported each time; without labelled
findings of both kinds every candidate stays, with a null probability; an
empty table gives an empty result; other columns are not read.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.tables import stored

#: A whole run of characters that credentials are made of, without full stops around it.
RUN = r"[A-Za-z0-9+/_~-][A-Za-z0-9+/_.~-]*(?<!\.)"
#: Characters of a candidate, and of one after a credential's name.
LONG, SHORT = 16, 4
#: Words that often name a credential.
NAMES = r"(?i)(token|secret|passw|pwd|key|auth|credential|bearer|api)"
FEATURES = [
    "size", "kinds", "digits", "capitals", "vowels", "covered", "path", "named", "named_before", "word_after",
]


def candidates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``value`` and its neighbours ``earlier``, ``before`` and ``after``, for each candidate."""
    likely = F.col(text_col).rlike(r"[A-Za-z0-9+/_.~-]{%d}" % LONG) | F.col(text_col).rlike(NAMES)
    runs = F.regexp_extract_all(text_col, F.lit(RUN), F.lit(0))
    words = docs.where(likely).select(F.col(id_col).alias("doc_id"), runs.alias("words")).where(F.size("words") > 0)
    size = lambda i: F.length(F.get("words", i - 1))
    named = lambda i: F.coalesce(F.get("words", i - 2).rlike(NAMES), F.lit(False))
    at = F.filter(F.sequence(F.lit(1), F.size("words")), lambda i: (size(i) >= LONG) | ((size(i) >= SHORT) & named(i)))
    word = lambda i: F.coalesce(F.get("words", i), F.lit(""))
    found = F.transform(at, lambda i: F.struct(
        word(i - 1).alias("value"), word(i - 3).alias("earlier"), word(i - 2).alias("before"), word(i).alias("after")
    ))
    return words.select("doc_id", F.explode(found).alias("found")).select("doc_id", "found.*")


def frequent_words(found: DataFrame, size: int) -> list[str]:
    """The most frequent words of three to five letters beside candidates."""
    words = found.select(F.explode(F.array(F.lower("before"), F.lower("after"))).alias("word"))
    counts = words.where(F.col("word").rlike("^[a-z]{3,5}$")).groupBy("word").count()
    return [r["word"] for r in counts.orderBy(F.desc("count"), "word").limit(size).collect()]


def with_features(found: DataFrame, dictionary: list[str]) -> DataFrame:
    """``found`` with the forest's features as columns."""
    value, size = F.col("value"), F.length("value")
    share = lambda pattern: (size - F.length(F.regexp_replace(value, pattern, ""))) / size
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[a-z]+", "a"), "[A-Z]+", "b"), "[0-9]+", "c")
    starts = F.sequence(F.lit(1), size)
    in_word = lambda i: F.lit(False) if not dictionary else (
        F.substring(F.lower("value"), i, F.lit(3)).isin(dictionary)
        | F.substring(F.lower("value"), i, F.lit(4)).isin(dictionary)
        | F.substring(F.lower("value"), i, F.lit(5)).isin(dictionary)
    )
    flag = lambda test: test.cast("double")
    columns: dict[str, Column] = {
        "size": size.cast("double"),
        "kinds": F.length(kinds) / size,
        "digits": share("[0-9]"),
        "capitals": share("[A-Z]"),
        "vowels": share("(?i)[aeiou]"),
        "covered": F.size(F.filter(starts, in_word)) / size,
        "path": flag(value.rlike(r"^[./~]|/[^/]+/|\.[a-z]{2,4}$")),
        "named": flag(F.col("before").rlike(NAMES)),
        "named_before": flag(F.col("earlier").rlike(NAMES)),
        "word_after": flag(F.col("after").rlike("^[A-Za-z]+[.]?$")),
    }
    return found.withColumns(columns)


def scan_secrets(docs: DataFrame, findings: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **limits: int) -> DataFrame:
    """Secrets in ``docs``: their candidates without false positives."""
    found = stored(candidates(docs, id_col=id_col, text_col=text_col), "secret_candidates")
    return remove_false_positives(found, findings, **limits)


def remove_false_positives(
    found: DataFrame, findings: DataFrame, *, max_findings: int = 20_000, dictionary_size: int = 2_000, trees: int = 20
) -> DataFrame:
    """``doc_id``, ``value``, ``before`` and ``probability`` of every candidate that the forest takes for a secret.

    ``found`` are stored ``candidates``. ``findings`` are labelled ones:
    ``value``, ``earlier``, ``before``, ``after`` and ``is_secret`` (0 or 1).
    """
    dictionary = frequent_words(found, dictionary_size)
    kinds = {r["is_secret"]: r["count"] for r in findings.where("is_secret in (0, 1)").groupBy("is_secret").count().collect()}
    if len(kinds) < 2:
        return found.select("doc_id", "value", "before", F.lit(None).cast("double").alias("probability"))
    # Each kind may fill half of the sample; a hash of the finding decides which are in it.
    share = F.lit(0.0)
    for kind, count in kinds.items():
        share = F.when(F.col("is_secret") == kind, min(1.0, max_findings / 2 / count)).otherwise(share)
    drawn = F.pmod(F.xxhash64("value", "before", "after"), F.lit(1 << 20)) < share * (1 << 20)
    vector = VectorAssembler(inputCols=FEATURES, outputCol="features")
    sample = with_features(findings.where(drawn), dictionary).select("is_secret", *FEATURES)
    forest = RandomForestClassifier(labelCol="is_secret", numTrees=trees, maxDepth=8, seed=1).fit(vector.transform(sample))
    scored = forest.transform(vector.transform(with_features(found, dictionary)))
    return scored.select("doc_id", "value", "before", vector_to_array("probability")[1].alias("probability")).where("probability > 0.5")
