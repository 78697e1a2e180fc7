"""Display formats on edge values: every hour, negatives, NULLs, thousands."""

from faregrid.functions import format_count, format_money, format_percent, format_price, hour_label


def test_hour_labels_cover_the_day(spark):
    rows = spark.range(24).select(hour_label("id").alias("label")).collect()
    labels = [r.label for r in rows]
    assert labels[0] == "12 AM" and labels[6] == "06 AM" and labels[12] == "12 PM" and labels[18] == "06 PM"
    assert labels[23] == "11 PM" and len(set(labels)) == 24


def test_money_count_price_percent(spark):
    df = spark.createDataFrame([(1234567.5, 1234567, 5.7, 19.5), (-12.3, 0, 5.71, 100.0), (None, None, None, None)],
                               "m double, c long, p double, q double")
    got = [tuple(r) for r in df.select(format_money("m"), format_count("c"), format_price("p"), format_percent("q")).collect()]
    assert got == [
        ("$1,234,567.50", "1,234,567", "$5.7", "19.5%"),
        ("$-12.30", "0", "$5.71", "100.0%"),
        (None, None, None, None),
    ]
