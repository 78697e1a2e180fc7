"""Near-duplicate groups by circulant MinHash, banding and exact Jaccard verification.

A signature needs only two permutations of the 32-bit numbers: the first scatters a
document's shingles, the second, shifted by one more place for each coordinate, ranks
them. Documents that agree on a whole band of coordinates share a bucket. Buckets are
not expanded into all their pairs at first: in each round, every document meets one member
of its buckets. That is the member with the most company, such as the page that many others were
copied from, so even a large group is found with one comparison per document. Then all pairs of
different groups in the buckets that still mix groups are compared.

Full shingle sets are large. A short bitmap of each set first rules out pairs that cannot
be similar enough; only the texts of the others are read again and compared in full.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregrid.llm.components import connected_components
from faregrid.llm.shingles import mix, shingle_sets, text_bytes, text_slices
from faregrid.operators.broadcast import broadcast_if_small
from faregrid.sources.tables import ensure_checkpoint_dir

#: 30 bands of 4 coordinates miss a pair of similarity 0.75 once in about 90,000 times.
BANDS, ROWS = 30, 4
#: Rounds in which every document meets one other, before all pairs that are left are compared.
ROUNDS = 2
#: Length of the bitmap that stands for a shingle set.
PARITY_BITS = 1024
#: Members of a crowded bucket that are compared with equally many others in one place, and pairs compared at once.
PART, PAIRS = 2000, 1 << 16


def permute(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 32-bit numbers."""
    x = (x ^ (x >> np.uint32(16))) * np.uint32(0x85EBCA6B)
    x ^= x >> np.uint32(13)
    x *= np.uint32(0xC2B2AE35)
    x ^= x >> np.uint32(16)
    return x


def signatures(sets: list[np.ndarray], coordinates: int) -> np.ndarray:
    """One row of circulant MinHash coordinates per set; the sets are not empty.

    The upper half of a well-mixed shingle hash is its place after the first permutation.
    """
    result = np.empty((len(sets), coordinates), np.uint32)
    start = 0
    while start < len(sets):
        end, n = start, 0
        while end < len(sets) and (end == start or n + len(sets[end]) <= 1 << 15):
            n += len(sets[end])
            end += 1
        places = (np.concatenate(sets[start:end]) >> np.uint64(32)).astype(np.uint32)
        firsts = np.r_[0, np.cumsum([len(s) for s in sets[start : end - 1]], dtype=np.int64)]
        for shift in range(coordinates):
            result[start:end, shift] = np.minimum.reduceat(permute(places + np.uint32(shift)), firsts)
        start = end
    return result


def band_keys(signature: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One bucket number per band for each signature."""
    parts = signature.reshape(len(signature), bands, rows).astype(np.uint64)
    keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), parts.shape[:2])
    for i in range(rows):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, i])
    return keys.view(np.int64)


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """For each value of a shingle's lowest bits, whether an odd number of shingles has it; packed into 64-bit numbers."""
    odd = np.bincount((shingles % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _may_be_similar(percent: int) -> Column:
    """False only for pairs that cannot reach the similarity, judged by their set sizes and parity bits.

    A shingle that only one set has changes one parity bit, so sets differ in at least as many shingles
    as bits. With s shingles in both sets together and d that only one has, the similarity is (s - d) / (s + d).
    """
    a, b = F.col("a_n_shingles"), F.col("b_n_shingles")
    changed = sum((F.bit_count(F.col("a_parity")[i].bitwiseXOR(F.col("b_parity")[i])) for i in range(PARITY_BITS // 64)), F.lit(0))
    return (100 * F.least(a, b) >= percent * F.greatest(a, b)) & ((100 + percent) * changed <= (100 - percent) * (a + b))


def _sketches(docs: DataFrame, bands: int, rows: int) -> DataFrame:
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, "text"):
                sets = shingle_sets(*text_bytes(batch.column("text")))
                buckets = iter(band_keys(signatures([s for s in sets if len(s)], bands * rows), bands, rows).tolist())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id"),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                        pa.array([next(buckets) if len(s) else [] for s in sets], pa.list_(pa.int64())),
                        pa.array([parity_bits(s).tolist() for s in sets], pa.list_(pa.int64())),
                    ],
                    ["doc_id", "n_shingles", "content", "buckets", "parity"],
                )

    return docs.mapInArrow(sketched, f"doc_id {id_type}, n_shingles long, content binary, buckets array<long>, parity array<long>")


def _shingles(docs: DataFrame) -> DataFrame:
    """(doc_id, shingles), the sorted shingle hashes as bytes."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, "text"):
                sets = shingle_sets(*text_bytes(batch.column("text")))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([s.tobytes() for s in sets], pa.binary())], ["doc_id", "shingles"])

    return docs.mapInArrow(shingled, f"doc_id {id_type}, shingles binary")


def _similar(pairs: DataFrame, percent: int) -> DataFrame:
    """The (low, high) of the pairs (low, high, a_set, b_set) whose sets reach the similarity."""

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = []
            for x, y in zip(batch.column("a_set"), batch.column("b_set")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([x, y]), kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                hits.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["low", "high"]).filter(pa.array(hits, pa.bool_()))

    id_type = pairs.schema["low"].dataType.simpleString()
    return pairs.mapInArrow(verified, f"low {id_type}, high {id_type}")


def _verified(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The (low, high) of the pairs (a, b, low, high) whose texts reach the similarity."""
    named = broadcast_if_small(pairs.select(F.explode(F.array("a", "b")).alias("named")).distinct())
    sets = _shingles(texts.join(named, texts["doc_id"] == named["named"], "left_semi")).dropDuplicates(["doc_id"]).checkpoint()
    a_sets, b_sets = (sets.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"{side}_set")) for side in "ab")
    return _similar(pairs.join(a_sets, "a").join(b_sets, "b").select("low", "high", "a_set", "b_set"), percent)


def _run_ends(*columns: np.ndarray) -> np.ndarray:
    """For each row, where the run of rows with the same values ends."""
    new = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
    edges = np.r_[0, new, len(columns[0])]
    return np.repeat(edges[1:], np.diff(edges))


def _compared(rows: pa.Table, percent: int) -> Iterator[pa.RecordBatch]:
    """The pairs of different groups that may be similar, within each (bucket, first, second) of the sorted rows."""
    bucket, first, second, part, size = (rows.column(c).to_numpy() for c in ("bucket", "first", "second", "part", "n_shingles"))
    group = rows.column("component").combine_chunks().dictionary_encode().indices.to_numpy()
    parity = rows.column("parity").combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(rows), -1)
    ends = _run_ends(bucket, first, second)
    # A part met with itself is sorted by group; with another part, all of its rows come first.
    begins = np.where(first == second, _run_ends(bucket, first, second, group), _run_ends(bucket, first, second, part))
    counts = ends - begins
    before = np.r_[0, np.cumsum(counts)]
    start = 0
    while start < len(rows):
        end = max(start + 1, int(np.searchsorted(before, before[start] + PAIRS, "right")) - 1)
        a = np.repeat(np.arange(start, end), counts[start:end])
        b = np.arange(len(a)) - np.repeat(before[start:end] - before[start] - begins[start:end], counts[start:end])
        start = end
        likely = (group[a] != group[b]) & (100 * np.minimum(size[a], size[b]) >= percent * np.maximum(size[a], size[b]))
        a, b = a[likely], b[likely]
        changed = np.bitwise_count(parity[a] ^ parity[b]).sum(axis=1, dtype=np.int64)
        likely = (100 + percent) * changed <= (100 - percent) * (size[a] + size[b])
        if likely.any():
            sides = [rows.select(["node", "component"]).take(pa.array(side[likely])) for side in (a, b)]
            yield from pa.table([c for side in sides for c in side.columns], ["a", "a_component", "b", "b_component"]).to_batches()


def _remaining_pairs(placed: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """The (a, b, low, high) of all pairs of different groups that share a bucket and may be similar.

    A crowded bucket is cut into parts, and each two parts meet in a place of their own. Members of its
    largest group need no comparison with each other, so their parts meet only those of the others.
    """
    sizes = placed.groupBy("bucket", "component").count().groupBy("bucket").agg(
        F.sum("count").alias("n"), F.max(F.struct("count", "component")).alias("largest")
    ).where("n > largest.count")
    crowded = F.col("n") > PART
    in_largest = crowded & (F.col("component") == F.col("largest.component"))
    parts = F.when(crowded, F.ceil((F.col("n") - F.col("largest.count")) / PART)).otherwise(1)
    largest_parts = F.when(crowded, F.ceil(F.col("largest.count") / PART)).otherwise(0)
    place = F.xxhash64("node")
    met = (
        placed.join(sizes, "bucket")
        .withColumns({"parts": parts, "largest_parts": largest_parts, "in_largest": in_largest})
        .withColumn("part", F.when(F.col("in_largest"), F.col("parts") + F.pmod(place, "largest_parts")).otherwise(F.pmod(place, "parts")))
        .join(groups.select("node", "n_shingles", "parity"), "node")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1 + F.when(F.col("in_largest"), 0).otherwise(F.col("largest_parts")))))
        .select("bucket", F.least("part", "other").alias("first"), F.greatest("part", "other").alias("second"), "part", "component", "node", "n_shingles", "parity")
    )
    place_of = ["bucket", "first", "second"]

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if rest is None else pa.concat_tables([rest, rows])
            ends = _run_ends(*(rows.column(c).to_numpy() for c in place_of))
            # The last place may go on in the next batch.
            whole = int(np.searchsorted(ends, len(rows)))
            yield from _compared(rows.slice(0, whole), percent) if whole else ()
            rest = rows.slice(whole)
        if rest is not None and len(rest):
            yield from _compared(rest, percent)

    id_type = placed.schema["node"].dataType.simpleString()
    return (
        met.repartition(*place_of).sortWithinPartitions(*place_of, "part", "component")
        .mapInArrow(compared, f"a {id_type}, a_component {id_type}, b {id_type}, b_component {id_type}")
        .select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"),
            F.least("a_component", "b_component").alias("low"), F.greatest("a_component", "b_component").alias("high"),
        )
        .distinct()
    )


def _merges(found: DataFrame) -> DataFrame:
    """(component, into) of the groups that the links (low, high) tie together; others do not change."""
    merged = connected_components(found.toDF("a", "b")).select(F.col("node").alias("component"), F.col("component").alias("into"))
    return broadcast_if_small(merged)


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75,
    bands: int = BANDS, rows: int = ROWS, rounds: int = ROUNDS,
) -> DataFrame:
    """Group documents that are linked by near duplicates.

    Two documents are linked if their sets of five-word shingles (ASCII letters in lower
    case) have a Jaccard similarity of ``percent`` or more. Returns doc_id, n_shingles,
    component_id (smallest id reachable over links) and kept (whether that is the document
    itself). Texts with fewer than five words have one shingle; null and blank texts have none
    and are linked with nothing. An id stands for one document, so repeated rows share a result.

    Every pair of different groups that shares a bucket is compared in the end. ``docs`` is read
    once in each round, so pass a written table rather than a costly plan.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    sketches = _sketches(texts, bands, rows).checkpoint()

    # Equal sets are one node, named by its smallest document.
    nodes = sketches.where("content IS NOT NULL").groupBy("content").agg(F.min("doc_id").alias("node"))
    members = sketches.join(nodes, "content", "left")
    groups = (
        members.where("doc_id = node").dropDuplicates(["node"])
        .select("node", F.col("node").alias("component"), "n_shingles", "parity", "buckets").checkpoint()
    )
    placed = groups.select("node", "component", F.explode("buckets").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    placed = placed.join(shared, "bucket").checkpoint()
    # What many others were copied from shares more buckets than they do with each other.
    crowd = placed.groupBy("node").agg(F.sum("size").alias("crowd"))
    placed = placed.drop("size").join(crowd, "node").checkpoint()
    groups = groups.drop("buckets")

    regrouped = F.coalesce("into", "component").alias("component")
    for turn in range(rounds):
        order = F.xxhash64("node", F.lit(turn)) if turn % 2 else -F.col("crowd")
        mixed = (
            placed.groupBy("bucket")
            .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min(F.struct(order, "node", "component")).alias("pivot"))
            .where("low < high").drop("low", "high")
        )
        placed = placed.join(mixed, "bucket").checkpoint()
        # Members of one group need no comparison, however large the group.
        met = placed.where("pivot.component <> component").groupBy("node", F.col("pivot.node").alias("pivot")).count()
        closest = met.groupBy("node").agg(F.max_by("pivot", F.struct("count", "pivot")).alias("pivot"))
        placed = placed.drop("pivot")
        pairs = closest.select(F.least("node", "pivot").alias("a"), F.greatest("node", "pivot").alias("b")).distinct()
        for side in "ab":
            pairs = pairs.join(groups.toDF(side, f"{side}_component", f"{side}_n_shingles", f"{side}_parity"), side)
        pairs = pairs.where(_may_be_similar(percent)).select(
            "a", "b", F.least("a_component", "b_component").alias("low"), F.greatest("a_component", "b_component").alias("high"),
        )
        found = _verified(pairs.checkpoint(), texts, percent).checkpoint()
        if found.isEmpty():
            break
        merged = _merges(found)
        groups = groups.join(merged, "component", "left").select("node", regrouped, "n_shingles", "parity").checkpoint()
        placed = placed.join(merged, "component", "left").select("node", regrouped, "bucket", "crowd")

    found = _verified(_remaining_pairs(placed, groups, percent).checkpoint(), texts, percent).checkpoint()
    groups = groups.join(_merges(found), "component", "left").select("node", regrouped)

    component = F.coalesce("component", "node", "doc_id")
    return members.select("doc_id", "n_shingles", "node").join(groups.select("node", "component"), "node", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs``, all columns, with one document of each near-duplicate group; rows without an id stay."""
    groups = near_duplicate_groups(docs, id_col, **options)
    dropped = groups.where("NOT kept").select(F.col("doc_id").alias("_dropped")).distinct()
    return docs.join(dropped, docs[id_col] == dropped["_dropped"], "left_anti")
