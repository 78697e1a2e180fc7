"""Byte-pair encoding of whole documents by speculation and verification.

For each new word, the longest matching vocabulary entries are proposed from left
to right. A sequence of tokens is what merging would give exactly if every two
neighbours are compatible: no merge across their border would have come before the
merges that formed them. That is checked for all neighbours of a batch at once with
numpy; only words with an incompatible pair are merged step by step.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.llm.shingles import text_slices

#: No merge has this rank.
NEVER = np.int64(1 << 40)
#: Words remembered by a worker process before it forgets those that the latest texts did without.
REMEMBERED = 100_000


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte: itself if visible, else the next one from U+0100."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


#: Texts with none of these characters are split with the standard library's faster patterns.
BEYOND_LATIN = re.compile("[^\0-\u024f]")


def latin_pattern(pattern: str) -> str:
    """The pattern with its Unicode classes (\\p{L}, \\p{N} and white space) spelled out for characters up to U+024F."""
    for name in (r"\p{L}", r"\p{N}", r"\s"):
        pattern = pattern.replace(name, "".join(re.escape(c) for c in map(chr, range(0x250)) if regex.match(name, c)))
    return pattern


class WordBpe:
    """A tokenizer file with NFC, white-space and lower-case normalizing, a split pattern and merges with word ends."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        model = parsed["model"]
        self.end = model["end_of_word_suffix"]
        self.vocab: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.pieces = regex.compile(parsed["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.latin_pieces = re.compile(latin_pattern(self.pieces.pattern))
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.strings = [""] * (max([*self.vocab.values(), *self.special.values()]) + 1)
        for token, number in [*self.vocab.items(), *self.special.items()]:
            self.strings[number] = token
        self.longest = max(map(len, self.vocab))
        #: The length of the longest token that begins with three given characters.
        self.reach: dict[str, int] = {}
        for token in self.vocab:
            self.reach[token[:3]] = max(len(token), self.reach.get(token[:3], 3))
        self.alphabet = dict(enumerate(byte_alphabet()))
        self.known: dict[str, bytes] = {}

        pairs = [(self.vocab[a], self.vocab[b], self.vocab[a + b]) for a, b in model["merges"]]
        left, right, made = np.array(pairs, np.int64).reshape(-1, 3).T
        self.made = made
        keys = left << 32 | right
        self.keys, first = np.unique(keys, return_index=True)
        self.key_ranks = first.astype(np.int64)
        size = len(self.strings)
        #: For each token, the rank of the merge that forms it (-1: none) and that merge's two sides.
        self.formed, self.left, self.right = np.full(size, -1), np.zeros(size, np.int64), np.zeros(size, np.int64)
        self.formed[made], self.left[made], self.right[made] = np.arange(len(made)), left, right

    def propose(self, word: str) -> list[int]:
        """Longest matches from left to right; the last one carries the word end. ``word`` is in the byte alphabet."""
        tokens, at, n, vocab, reach = [], 0, len(word), self.vocab, self.reach
        whole = word + self.end
        while at < n:
            token = vocab.get(whole[at:]) if n - at <= self.longest else None
            stop = n
            if token is None:
                stop = min(n - 1, at + reach.get(word[at : at + 3], 2))
                while (token := vocab.get(word[at:stop])) is None:
                    stop -= 1
                    if stop <= at:
                        return []
            tokens.append(token)
            at = stop
        return tokens

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging the text of tokens a and b together keeps them apart, pair by pair."""
        result = np.ones(len(a), bool)
        live = np.arange(len(a))
        # Going back in time: u is the token at the right edge of a, v the one at the left edge of b;
        # u_until and v_until are the ranks of the merges that swallow them.
        u, v = a.copy(), b.copy()
        u_until, v_until = np.full(len(a), NEVER), np.full(len(a), NEVER)
        while len(live):
            rank = self.rank(u, v)
            bridged = (rank < u_until) & (rank <= v_until) & (rank < NEVER)
            result[live[bridged]] = False
            u_formed, v_formed = self.formed[u], self.formed[v]
            back_u = u_formed > v_formed
            u, u_until = np.where(back_u, self.right[u], u), np.where(back_u, u_formed, u_until)
            v, v_until = np.where(back_u, v, self.left[v]), np.where(back_u, v_until, v_formed)
            going = ~bridged & ((u_formed >= 0) | (v_formed >= 0))
            live, u, v, u_until, v_until = live[going], u[going], v[going], u_until[going], v_until[going]
        return result

    def rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The rank of the merge of each pair, NEVER if there is none."""
        key = a << 32 | b
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.key_ranks[at], NEVER)

    def merge(self, words: list[str]) -> list[bytes]:
        """Exact merging of many words side by side: in each, the earliest merge first, leftmost among equals."""
        tokens = np.array([self.vocab[c] for w in words for c in (*w[:-1], w[-1] + self.end)], np.int64)
        owner = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(tokens):
            rank = np.full(len(tokens), NEVER)
            rank[:-1] = np.where(owner[1:] == owner[:-1], self.rank(tokens[:-1], tokens[1:]), NEVER)
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.r_[starts, len(tokens)]))
            done.append((tokens[lowest == NEVER], owner[lowest == NEVER]))
            hits = np.flatnonzero((rank == lowest) & (rank < NEVER))
            # Hits side by side come from a repeated token; only every other one can be merged.
            run = np.flatnonzero(np.r_[True, np.diff(hits) != 1]) if len(hits) else hits
            hits = hits[(np.arange(len(hits)) - np.repeat(run, np.diff(np.r_[run, len(hits)]))) % 2 == 0]
            tokens[hits] = self.made[rank[hits]]
            keep = lowest < NEVER
            keep[hits + 1] = False
            tokens, owner = tokens[keep], owner[keep]
        flat, owner = (np.concatenate(x) for x in zip(*done))
        raw = flat[np.argsort(owner, kind="stable")].astype("<u4").tobytes()
        ends = (np.cumsum(np.bincount(owner, minlength=len(words))) * 4).tolist()
        return [raw[start:end] for start, end in zip([0, *ends], ends)]

    def learn(self, words: list[str]) -> None:
        """Encode words that are not known yet."""
        spelled = ["".join(map(self.alphabet.__getitem__, w.encode("utf-8"))) if not w.isalpha() or not w.isascii() else w for w in words]
        proposals = [self.propose(w) for w in spelled]
        lengths = np.fromiter(map(len, proposals), np.int64, len(proposals))
        flat = np.fromiter((t for p in proposals for t in p), np.int64, int(lengths.sum()))
        owner = np.repeat(np.arange(len(words)), lengths)
        same = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, where = np.unique(flat[same] << 32 | flat[same + 1], return_inverse=True)
        fits = self.compatible(pairs >> 32, pairs & 0xFFFFFFFF)[where]
        failed = lengths == 0
        failed[owner[same[~fits]]] = True
        raw, ends = flat.astype("<u4").tobytes(), (np.cumsum(lengths) * 4).tolist()
        start = 0
        for word, end in zip(words, ends):
            self.known[word] = raw[start:end]
            start = end
        if failed.any():
            again = np.flatnonzero(failed).tolist()
            self.known.update(zip([words[i] for i in again], self.merge([spelled[i] for i in again])))

    def split(self, text: str) -> list[str]:
        """Words of the normalized text. Capital sigma is lower-cased without regard to its place."""
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        return (self.pieces if BEYOND_LATIN.search(text) else self.latin_pieces).findall(text)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers; none for a null or empty text."""
        sections = []
        for text in texts:
            parts = self.split_special.split(text) if text and self.split_special and "<" in text else [text or ""]
            sections.append([self.split(part) if i % 2 == 0 else part for i, part in enumerate(parts)])
        words = set().union(*(part for parts in sections for part in parts[::2]))
        if len(self.known) > REMEMBERED:
            self.known = {w: self.known[w] for w in words if w in self.known}
        new = words.difference(self.known)
        if new:
            self.learn(list(new))
        known = self.known.__getitem__
        return [
            b"".join(b"".join(map(known, part)) if i % 2 == 0 else self.special[part].to_bytes(4, "little") for i, part in enumerate(parts))
            for parts in sections
        ]

    def decode(self, ids: bytes) -> str:
        """The tokens' strings with spaces between them, special ones included."""
        return " ".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=1)
def load(definition: str) -> WordBpe:
    return WordBpe(definition)


def encode_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and decode it again.

    ``tokenizer`` is the content of a tokenizer file (JSON). Returns doc_id, n_tokens, ids
    (little-endian unsigned 32-bit integers) and decoded. A null text counts as empty and has
    no tokens. Rows are encoded one by one, so repeated rows give repeated results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(shared.value)
        for batch in batches:
            for part in text_slices(batch, "text"):
                ids = bpe.encode(part.column("text").to_pylist())
                columns = [pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()), pa.array(map(bpe.decode, ids), pa.string())]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", "n_tokens", "ids", "decoded"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(encoded, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids binary, decoded string")
