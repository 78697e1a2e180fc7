"""Fill-in-the-middle training texts, made with Arrow's compute functions on whole batches.

Each text is cut at two random places into a prefix, a middle and a suffix, which are
written in an order that lets a model learn to fill in the middle from both sides. Cuts
fall between units: runs of letters, or single other characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregrid.llm.shingles import text_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: A run of letters or one other character, as UTF-8 bytes; and a byte that UTF-8 never uses.
UNIT = rb"([A-Za-z]+|[\x00-\x40\x5B-\x60\x7B-\x7F]|[\xC0-\xF7][\x80-\xBF]+)"
BREAK = b"\xff"


def _modulo(a: pa.Array, b: pa.Array) -> pa.Array:
    return pc.subtract(a, pc.multiply(pc.divide(a, b), b))


def split_roles(texts: pa.Array, one: pa.Array, other: pa.Array) -> tuple[pa.Array, list[pa.Array]]:
    """The number of units of each text, and its prefix, middle and suffix.

    The cuts are the two random numbers modulo the number of places to cut at.
    """
    marked = pc.replace_substring_regex(texts.cast(pa.large_binary()), pattern=UNIT, replacement=rb"\1" + BREAK)
    # An empty unit follows the last break; it goes with the suffix.
    units = pc.split_pattern(marked, pattern=BREAK)
    places = pc.list_value_length(units).cast(pa.int64())
    cuts = _modulo(one, places), _modulo(other, places)
    first, second = pc.min_element_wise(*cuts), pc.max_element_wise(*cuts)

    flat, parent = pc.list_flatten(units), pc.list_parent_indices(units)
    starts = pc.subtract(pc.cumulative_sum(places), places)
    ordinal = pc.subtract(pa.array(np.arange(len(flat))), starts.take(parent))
    before_first, before_second = pc.less(ordinal, first.take(parent)), pc.less(ordinal, second.take(parent))
    roles = [
        (before_first, first),
        (pc.and_not(before_second, before_first), pc.subtract(second, first)),
        (pc.invert(before_second), pc.subtract(places, second)),
    ]
    pieces = []
    for mask, sizes in roles:
        offsets = np.r_[0, np.cumsum(sizes.to_numpy())]
        lists = pa.LargeListArray.from_arrays(pa.array(offsets, pa.int64()), flat.filter(mask))
        pieces.append(pc.binary_join(lists, pa.scalar(b"", flat.type)).cast(pa.large_string()))
    return pc.subtract(places, 1), pieces


def _transformed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            text = part.column("text").cast(pa.large_string())
            n, (prefix, middle, suffix) = split_roles(text, part.column("one"), part.column("other"))
            form = part.column("form")
            p, s, m, nothing = (pa.scalar(x, pa.large_string()) for x in (PREFIX, SUFFIX, MIDDLE, ""))
            psm = pc.binary_join_element_wise(p, prefix, s, suffix, m, middle, nothing)
            spm = pc.binary_join_element_wise(s, suffix, p, prefix, m, middle, nothing)
            plain = pc.equal(form, "plain")
            none = pa.scalar(None, pa.int64())
            columns = {
                "doc_id": part.column("doc_id"), "n": n, "form": form,
                "prefix_chars": pc.if_else(plain, none, pc.utf8_length(prefix).cast(pa.int64())),
                "middle_chars": pc.if_else(plain, none, pc.utf8_length(middle).cast(pa.int64())),
                "output": pc.if_else(plain, text, pc.if_else(pc.equal(form, "psm"), psm, spm)).cast(pa.string()),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def fill_in_middle(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: str = "1", changed_percent: int = 90, suffix_first_percent: int = 20
) -> DataFrame:
    """Rearrange texts for learning to fill in the middle.

    Returns for every row doc_id, n (units), form (psm: prefix, suffix, middle; spm: suffix, prefix,
    middle; plain: unchanged), prefix_chars, middle_chars and output. Of all texts, ``changed_percent`` are
    rearranged, and of these ``suffix_first_percent`` begin with the suffix. Empty and null texts and texts
    that hold a marker stay plain. Everything random follows from ``seed`` and the id, so reruns agree and rows
    with one id are cut alike; a null id counts as an empty one.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), digest.alias("digest"))
    number = [F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    form = (
        F.when((F.col("text") == "") | marked | (number[2] % 100 >= changed_percent), "plain")
        .when(number[3] % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.select("doc_id", "text", number[0].alias("one"), number[1].alias("other"), form.alias("form")).mapInArrow(
        _transformed, f"doc_id {id_type}, n long, form string, prefix_chars long, middle_chars long, output string"
    )


def restored(output: Column, form: Column) -> Column:
    """The original text of a rearranged one."""
    parts = F.split(output, "<[PSM]>", -1)
    order = F.when(form == "psm", F.array(*map(F.lit, (1, 3, 2)))).when(form == "spm", F.array(*map(F.lit, (2, 3, 1))))
    return F.coalesce(F.concat(*[F.get(parts, F.get(order, F.lit(i))) for i in range(3)]), output)
