"""Fill-in-the-middle texts against a plain version that works on one text at a time."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from faregrid.llm.fill_middle import fill_in_middle, restored


def _expected(doc_id, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    first, second = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:first]), "".join(units[first:second]), "".join(units[second:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_matches_the_plain_version_and_restores(spark):
    rng = random.Random(3)
    # Made-up texts, some with whole or broken markers.
    parts = ["word", "A", " ", "\n", "9", "é", "日本", "🙂", "<", "P>", "<P", ">", "\x00", "ÿ", "\x7f"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.choice([0, 1, 3, 40, 900]))) for _ in range(300)]
    rows = [*enumerate(texts), (1000, None), (1001, ""), (1002, "x"), (None, "no id here"), (1003, "a <M> b"), (5, texts[5]), (1004, "long text, " * 200_000)]
    # ``one`` and ``form`` clash with names that the operator uses itself.
    docs = spark.createDataFrame([(*row, 1, "f") for row in rows], "doc_id long, text string, one int, form string")
    made = fill_in_middle(docs)
    key = lambda row: (row[0] is None, row[0] or 0)
    assert sorted(map(tuple, made.collect()), key=key) == sorted((_expected(*row) for row in rows), key=key)
    assert {row["form"] for row in made.select("form").distinct().collect()} == {"plain", "psm", "spm"}
    again = made.select("doc_id", restored(F.col("output"), F.col("form")).alias("text")).collect()
    assert sorted(map(tuple, again), key=key) == sorted(((i, text or "") for i, text in rows), key=key)


def test_no_rows(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).collect() == []
