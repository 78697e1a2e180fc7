"""Byte-level encoding against the tiktoken library, and exact round trips."""

import base64
import random

import pytest
import tiktoken

from faregrid.llm.byte_bpe import ByteBpe, encode_documents
from faregrid.llm.queries import BYTE_PATTERN, byte_ranks


@pytest.fixture(scope="module")
def library():
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, byte_ranks().splitlines())}
    return tiktoken.Encoding("test", pat_str=BYTE_PATTERN, mergeable_ranks=ranks, special_tokens={})


def _texts():
    """Made-up texts with runs of letters, digits, spaces, marks and contractions of many lengths."""
    rng = random.Random(5)
    parts = ["word", " word", "'re", "'", "  ", "\n", "\n\n ", " \t", "123", " 7", "é", "ß", "日本語", "🙂", "…", "!?", " <|x|>", "s", "aaaaaaaa", "　", "\x00"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.choice([1, 5, 60, 700]))) for _ in range(60)]
    return [*texts, "", None, "a" * 3000, " " * 2000 + "x", "ab" * 1500 + "'ll go", texts[4], texts[4]]


def _check(rows, texts, library):
    assert sorted(row["doc_id"] for row in rows) == list(range(len(texts)))
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert row["ids"] == library.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode("utf-8")


@pytest.mark.parametrize("chunk, overlap", [(1 << 16, 1 << 8), (64, 16), (7, 4), (500, 0)])
def test_same_tokens_as_the_library(spark, library, chunk, overlap):
    texts = _texts()
    # ``digest``, ``number`` and ``ids`` clash with names that the operator uses itself.
    docs = spark.createDataFrame([(i, text, "x", 1, 2) for i, text in enumerate(texts)], "doc_id long, text string, digest string, number int, ids int")
    _check(encode_documents(docs, byte_ranks(), BYTE_PATTERN, chunk=chunk, overlap=overlap).collect(), texts, library)


def test_no_rows_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "one two"), (None, "one two"), (3, None)], "doc_id int, text string")
    encoded = encode_documents(docs, byte_ranks(), BYTE_PATTERN)
    assert [row["doc_id"] for row in encoded.orderBy("doc_id").collect()] == [None, None, 3]
    assert encode_documents(docs.limit(0), byte_ranks(), BYTE_PATTERN).collect() == []


def test_a_long_run_is_merged_in_order(library):
    bpe = ByteBpe(byte_ranks(), BYTE_PATTERN)
    rng = random.Random(9)
    pieces = ["".join(rng.choice("aetion") for _ in range(n)) for n in (1, 2, 3, 50, 20_000)] + ["a" * n for n in range(1, 40)]
    for piece, ids in zip(pieces, bpe.encode([[piece] for piece in pieces])):
        assert ids.tolist() == library.encode_ordinary(piece)
