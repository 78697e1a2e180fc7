"""Byte-level BPE of whole documents from overlapping chunks.

Long texts are cut into chunks that reach a little into the next one, and Spark deals the
chunks to its tasks, so one huge text does not hold up a whole job. Each chunk is split
into pre-tokens on its own. A chunk may begin inside a pre-token, but its borders soon fall
in step with the true ones; from there on its pre-tokens are used, and only those before
are matched again. The pieces are then encoded by merge ranks. Decoding joins the tokens' bytes.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.llm.shingles import text_slices

#: Characters of a chunk and how far it reaches into the next one.
CHUNK, OVERLAP = 1 << 16, 1 << 8
#: A pre-token may depend on this many characters after its end.
LOOKAHEAD = 3
#: Pieces that a worker process remembers.
REMEMBERED = 400_000
#: No token has this rank.
NEVER = np.int64(1 << 40)


class ByteBpe:
    """A rank file (a base64 token and its rank in each line) and the pattern that splits texts."""

    def __init__(self, ranks: bytes, pattern: str):
        pairs = [line.split() for line in ranks.splitlines() if line]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.bytes = np.array([self.ranks.get(bytes([b]), 0) for b in range(256)], np.int64)
        halves = [
            (self.ranks[token[:i]] << 32 | self.ranks[token[i:]], rank)
            for token, rank in self.ranks.items() for i in range(1, len(token)) if token[:i] in self.ranks and token[i:] in self.ranks
        ]
        self.pairs, self.joined = np.array(sorted(halves) or [(-1, 0)], np.int64).T.copy()
        self.pattern = regex.compile(pattern)
        self.known: dict[str, bytes] = {}

    def rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The token that each pair of tokens joins to, NEVER if there is none."""
        key = a << 32 | b
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.joined[at], NEVER)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Merge many pieces side by side: in each, the pairs of the lowest rank that it holds, then the next.

        Joining a pair never makes room for a lower rank, because such a token would have been joined before.
        """
        tokens = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), list(map(len, pieces)))
        settled = []
        while len(tokens):
            rank = np.full(len(tokens), NEVER)
            rank[:-1] = np.where(owner[1:] == owner[:-1], self.rank(tokens[:-1], tokens[1:]), NEVER)
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.r_[starts, len(tokens)]))
            settled.append((owner[lowest == NEVER], tokens[lowest == NEVER]))
            at = np.flatnonzero((rank == lowest) & (rank < NEVER))
            # Of overlapping pairs (a token several times in a row), every second one is joined.
            first = np.maximum.accumulate(np.where(np.r_[True, np.diff(at) > 1], at, 0)) if len(at) else at
            at = at[(at - first) % 2 == 0]
            tokens[at] = rank[at]
            left = lowest < NEVER
            left[at + 1] = False
            tokens, owner = tokens[left], owner[left]
        owner, tokens = (np.concatenate(column) for column in zip(*settled))
        raw = tokens[np.argsort(owner, kind="stable")].astype("<u4").tobytes()
        ends = np.cumsum(4 * np.bincount(owner, minlength=len(pieces))).tolist()
        return [raw[start:end] for start, end in zip([0, *ends], ends)]

    def learn(self, pieces: set[str]) -> None:
        """Encode pieces that are not known yet."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(pieces.difference(self.known))
        raw = [piece.encode("utf-8") for piece in new]
        ranks = list(map(self.ranks.get, raw))
        self.known.update((piece, rank.to_bytes(4, "little")) for piece, rank in zip(new, ranks) if rank is not None)
        unmerged = [i for i, rank in enumerate(ranks) if rank is None]
        if unmerged:
            self.known.update(zip([new[i] for i in unmerged], self.merge([raw[i] for i in unmerged])))

    def encode(self, texts: list[list[str]]) -> list[np.ndarray]:
        """Token ids of texts that are given as their pieces."""
        self.learn(set().union(*texts))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), "<u4") for pieces in texts]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))

    def borders(self, chunk: str, last: bool) -> np.ndarray:
        """Where the chunk's pre-tokens end, without those that the characters after the chunk could change."""
        ends = np.fromiter((match.end() for match in self.pattern.finditer(chunk)), np.int64)
        return ends if last else ends[ends <= len(chunk) - LOOKAHEAD]

    def stitch(self, text: str, borders: list[np.ndarray], size: int) -> list[str]:
        """The pre-tokens of ``text`` from the borders found in its chunks, which begin every ``size`` characters."""
        pieces: list[str] = []
        at = 0
        for start, found in zip(range(0, len(text), size), borders):
            found = np.r_[0, found] + start
            stop = min(start + size, len(text))
            while at < stop:
                i = int(np.searchsorted(found, at))
                if i + 1 < len(found) and found[i] == at:
                    # In step with this chunk: take its pre-tokens up to the first that reaches the next chunk.
                    ends = found[i : int(np.searchsorted(found, stop)) + 1].tolist()
                    pieces.extend(text[a:b] for a, b in zip(ends, ends[1:]))
                    at = ends[-1]
                else:
                    end = self.pattern.match(text, at).end()
                    pieces.append(text[at:end])
                    at = end
        return pieces


@lru_cache(maxsize=1)
def load(ranks: bytes, pattern: str) -> ByteBpe:
    return ByteBpe(ranks, pattern)


def _encoded(bpe: ByteBpe, texts: list[list[str]]) -> list[pa.Array]:
    """The columns ids and decoded for texts given as pre-tokens."""
    ids = bpe.encode(texts)
    offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return [pa.ListArray.from_arrays(offsets, np.concatenate(ids).astype(np.int32)), pa.array(map(bpe.decode, ids), pa.binary())]


def encode_documents(
    docs: DataFrame, ranks: bytes, pattern: str, id_col: str = "doc_id", text_col: str = "text", chunk: int = CHUNK, overlap: int = OVERLAP
) -> DataFrame:
    """Encode every text and decode it again.

    ``ranks`` is the content of a rank file. ``pattern`` splits texts; it must match at every place, without
    looking back. Returns doc_id, ids (array of integers) and decoded (binary) for every row. A null text counts as
    empty and has no tokens. Equal long texts are encoded once; repeated rows and ids give repeated results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    long = F.length("text") > chunk

    def short_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(shared.value, pattern)
        for batch in batches:
            for part in text_slices(batch, "text"):
                columns = _encoded(bpe, [bpe.pattern.findall(text) for text in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", "ids", "decoded"])

    def split_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = load(shared.value, pattern)
        for batch in batches:
            batch["borders"] = [bpe.borders(text, last).astype("<u4").tobytes() for text, last in zip(batch["text"], batch["last"])]
            yield batch[["digest", "number", "text", "borders"]]

    def join_chunks(chunks: pd.DataFrame) -> pd.DataFrame:
        bpe = load(shared.value, pattern)
        chunks = chunks.sort_values("number")
        text = "".join([*chunks["text"].str.slice(0, chunk)])
        pieces = bpe.stitch(text, [np.frombuffer(b, "<u4").astype(np.int64) for b in chunks["borders"]], chunk)
        (ids,) = bpe.encode([pieces])
        return pd.DataFrame({"digest": chunks["digest"].iloc[:1].to_numpy(), "ids": [ids.astype(np.int32)], "decoded": [bpe.decode(ids)]})

    keyed = rows.where(long).withColumn("digest", F.sha2("text", 256))
    last = F.floor((F.length("text") - 1) / chunk).cast("int")
    chunks = (
        keyed.groupBy("digest").agg(F.first("text").alias("text"))
        .select("digest", "text", last.alias("_last"), F.explode(F.sequence(F.lit(0), last)).alias("number"))
        .select(
            "digest", "number", (F.col("number") == F.col("_last")).alias("last"),
            F.substr("text", F.col("number") * chunk + 1, F.lit(chunk + overlap)).alias("text"),
        )
        .repartition("digest", "number")
        .mapInPandas(split_chunks, "digest string, number int, text string, borders binary")
    )
    encoded = chunks.groupBy("digest").applyInPandas(join_chunks, "digest string, ids array<int>, decoded binary")
    return (
        rows.where(~long).mapInArrow(short_texts, f"doc_id {id_type}, ids array<int>, decoded binary")
        .unionByName(keyed.select("doc_id", "digest").join(encoded, "digest").drop("digest"))
    )
