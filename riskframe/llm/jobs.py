"""The corpus jobs: each takes a session and the folder of the landed tables.

They read ``documents``, ``embeddings``, ``pages`` and ``labels`` whole and
return the full result of their operator, with texts summed up as digests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import (
    bpe,
    exact_dedup,
    language_id,
    mixing,
    prefix_trie,
    quality,
    secret_labels,
    secret_scan,
    simhash,
    suffix_dedup,
    token_alignment,
    topk,
    url_filter,
    warc,
)
from riskframe.llm.tables import stored

RANKS = "byte_bpe_50k.tiktoken"
PIECES = "piece_bpe_32k.model"
URL_RULES = [
    url_filter.Rule("allow", "org", "/"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
]


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def remove_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the 200-byte passages that also occur elsewhere."""
    found = suffix_dedup.remove_repeated(_table(spark, base_dir, "documents"))
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 best matches among all vectors for every vector whose id is divisible by 20."""
    return topk.top_k(_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def tokenize_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests.

    ``tokenizer_dir`` holds the rank file; by default the environment variable
    TOKENIZER_DIR names it.
    """
    return tokenize(_table(spark, base_dir, "documents"), tokenizer_dir)


def tokenize(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` of every row of ``docs``."""
    ranks = bpe.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS))
    encoded = bpe.encode_and_decode(docs.select("doc_id", "text"), ranks)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, which document stays for its text."""
    return exact_dedup.mark_duplicates(_table(spark, base_dir, "documents"))


def identify_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    docs = _table(spark, base_dir, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    return language_id.identify_language(docs, ~F.col("held_out")).select("doc_id", "held_out", "lang_pred", "score")


def classify_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Perplexity of every document under trusted text, and whether it is accepted."""
    report, _ = quality.score_quality(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))
    return report


def mix_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the mix takes of every document."""
    mixed = mixing.mix_sources(_table(spark, base_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def archive_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page as its archived record tells it, after a round trip through WARC packages."""
    return warc.archive_pages(spark, _table(spark, base_dir, "pages"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    return simhash.near_duplicates(_table(spark, base_dir, "documents"))


def align_tokenizers(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary correspond in every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = os.path.join(folder, RANKS), os.path.join(folder, PIECES)
    return token_alignment.score_alignments(token_alignment.align_documents(_table(spark, base_dir, "documents"), *files))


def conversation_trie(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shared beginnings of all conversations, each taking up to three turns from the first of its twenty."""
    turns = _table(spark, base_dir, "conversations")
    conv = F.col("conv_id")
    head = (F.crc32(conv.cast("string")) % 4).cast("long")
    splices = turns.where(conv.isNotNull()).select("conv_id").distinct()
    splices = splices.select("conv_id", (conv - conv % 20).alias("base_id"), head.alias("head"))
    return prefix_trie.prefix_trie(turns, splices)


def judge_urls(spark: SparkSession, base_dir: str, referrals: DataFrame | None = None) -> DataFrame:
    """Whether each page's address is allowed, by the rules or by the links around its host.

    ``referrals`` may add links that are known from elsewhere, as ``source`` and ``target`` hosts.
    """
    pages = _table(spark, base_dir, "pages")
    links = url_filter.page_links(pages)
    return url_filter.judge_urls(pages, URL_RULES, links if referrals is None else links.union(referrals.select("source", "target")))


def scan_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in all documents, after a forest has removed false positives."""
    found = stored(secret_scan.candidates(_table(spark, base_dir, "documents")), "secret_candidates")
    return secret_scan.remove_false_positives(found, found.withColumn("is_secret", secret_labels.label(F.col("value"), F.col("before"))))
