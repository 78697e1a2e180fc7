"""Turn a folder of raw documents into a tokenized, weighted training corpus.

``STAGES`` lists the steps in order. Each takes (spark, docs, folder) and returns a
table; all but the last return the columns of ``documents``. ``run`` applies them one
after another and writes every intermediate table, so a lost executor never costs more
than the stage it was working on.

Run it with ``spark-submit corpus_pipeline.py <folder> <output>``.
"""

from __future__ import annotations

import sys
import uuid

from pyspark.sql import DataFrame, SparkSession

from faregrid.llm import bpe, exact_dedup, mixing, near_dedup, toxicity
from faregrid.llm.queries import SOURCE_WEIGHTS, read, tokenizer_definition
from faregrid.sources.tables import checkpoint_root


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that the labelled examples of the folder show to be toxic."""
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, read(spark, folder, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out or repeat documents so that each source has its share of the words."""
    return mixing.mix_documents(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids and decoded text of each document of the mix."""
    return bpe.encode_documents(docs, tokenizer_definition())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the last one's table."""
    tables = f"{checkpoint_root(spark)}/corpus-pipeline/{uuid.uuid4().hex}"
    docs = read(spark, folder, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{tables}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    session = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    run(session, sys.argv[1]).write.parquet(sys.argv[2])
