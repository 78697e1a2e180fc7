"""The training-data operators applied to a folder of Parquet tables.

Each function takes (spark, folder) and returns the operator's full result over
the whole table: ``documents`` (doc_id, text, lang, source), ``labels``
(doc_id, toxic) or ``pages`` (page_id, url, html).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.llm import (
    bpe, byte_bpe, exact_dedup, fill_middle, language_id, license_scan, line_quality, mixing, near_dedup, toxicity, url_blocking,
)

#: Source weights, dealt to the sources in code-point order.
SOURCE_WEIGHTS = [5, 2, 1]

#: How the byte-level ranks split a text before encoding.
BYTE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Host, path and action of the site rules.
SITE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which of the equal texts stays, for every document."""
    return exact_dedup.duplicate_groups(read(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the weighted mix takes of every document."""
    docs = read(spark, folder, "documents")
    return mixing.mixing_plan(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS))


def line_judgements(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and the line-by-line verdict for every document."""
    return line_quality.judge_lines(read(spark, folder, "documents"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by the site rules and its aliases."""
    pages = read(spark, folder, "pages")
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, action string")
    return url_blocking.judge_pages(pages, rules, url_blocking.page_links(pages))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices found in every document."""
    return license_scan.scan_licenses(read(spark, folder, "documents"))


def tokenizer_definition(folder: str | None = None) -> str:
    """The word-level BPE definition in ``folder``, by default the folder named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the token ids and of the decoded text, for every document."""
    encoded = bpe.encode_documents(read(spark, folder, "documents"), tokenizer_definition())
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")
    )


def byte_ranks(folder: str | None = None) -> bytes:
    """The byte-level rank file in ``folder``, by default the folder named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


def byte_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the byte-level token ids and of the decoded bytes, for every document."""
    encoded = byte_bpe.encode_documents(read(spark, folder, "documents"), byte_ranks(), BYTE_PATTERN)
    decimal = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(decimal, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def middle_filling(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is rearranged for filling in the middle, with digests of the result and of the text restored from it."""
    rearranged = fill_middle.fill_in_middle(read(spark, folder, "documents"))
    return rearranged.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_dedup.near_duplicate_groups(read(spark, folder, "documents"))


def id_fold(folds: int, column: str = "doc_id") -> Column:
    """The fold of a document, from the CRC-32 of its id as text."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def learned_toxicity(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """The toxicity model learned from labelled documents outside fold 0 of 5."""
    return toxicity.fit_toxicity(read(spark, folder, "documents"), read(spark, folder, "labels").where(id_fold(5) != 0))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document; fold 0 of 5 is held out from learning."""
    scores = toxicity.score_toxicity(read(spark, folder, "documents"), learned_toxicity(spark, folder))
    return scores.select("doc_id", (id_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; fold 2 of 4 is held out from learning."""
    docs = read(spark, folder, "documents")
    model = language_id.fit_language_model(docs.where(id_fold(4) != 2))
    return language_id.identify_languages(docs, model).select(
        "doc_id", (id_fold(4) == 2).alias("held_out"), F.col("language").alias("lang_pred"), F.col("probability").alias("score")
    )
