import random

from pyspark.sql import functions as F

from tablescrub.functions.text import is_disguised_missing, nullify_disguised, parse_numeric_text

# Formatted amounts and their values under the strip rule and the safe rule.
CASES = [
    ("$1,200", 1200.0, 1200.0), ("45%", 45.0, 45.0), ("€5", 5.0, 5.0), ("(1,200)", 1200.0, 1200.0),
    ("1,5", 15.0, 15.0), ("1,2,,3", 123.0, 123.0), ("1e3", 1000.0, 1000.0),
    ("-1,200", 1200.0, -1200.0), ("$-3.50", 3.5, -3.5), ("-$3.50", 3.5, -3.5), (".5", 5.0, 0.5),
    ("3F", 3.0, None), ("1,,2", None, None), ("1_000", None, None), ("é5", None, None),
    ("12 kg", None, None), ("2018-05-01", None, None), ("31,407,", 31407.0, 31407.0),
    ("7,040,218.65", 7040218.65, 7040218.65), ("61%,250", None, None), (None, None, None),
    ("", None, None), ("$", None, None),
]


def test_parse_modes(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "rid bigint, s string")
    rows = df.select("rid", parse_numeric_text(F.col("s"), "strip").alias("a"),
                     parse_numeric_text(F.col("s"), "safe").alias("b")).orderBy("rid").collect()
    for (text, strip, safe), r in zip(CASES, rows):
        assert r["a"] == strip, text
        assert r["b"] == safe, text


def test_nan_parses_only_in_strip_mode(spark):
    r = spark.createDataFrame([("NaN",)], "s string").select(
        parse_numeric_text(F.col("s"), "strip").alias("a"), parse_numeric_text(F.col("s")).alias("b")).first()
    assert r["a"] != r["a"] and r["b"] is None


def _value_by_scan(text):
    """The strip rule read one character at a time: a comma between two digits goes, and with
    it every later comma of the same stretch of digits and commas; then symbols at both ends."""
    kept, dropping = [], False
    for i, char in enumerate(text):
        if char == ",":
            dropping = dropping or (text[i - 1:i].isdigit() and text[i + 1:i + 2].isdigit())
            if dropping:
                continue
        elif not char.isdigit():
            dropping = False
        kept.append(char)
    digits = [i for i, char in enumerate(kept) if char.isdigit()]
    number = "".join(kept[digits[0]:digits[-1] + 1]) if digits else ""
    whole, _, fraction = number.partition(".")
    return float(number) if whole.isdigit() and (fraction.isdigit() or not fraction) else None


def test_strip_rule_matches_scan(spark):
    rnd = random.Random(7)
    texts = ["".join(rnd.choice("0123456789,,,.$-( )%") for _ in range(rnd.randint(1, 9))) for _ in range(400)]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    for r in df.select("s", parse_numeric_text(F.col("s"), "strip").alias("v")).collect():
        assert r["v"] == _value_by_scan(r["s"]), r["s"]


def test_disguised_tokens(spark):
    # Made-up values for the test: missing tokens padded and cased, and look-alikes that stay.
    missing = ["", "   ", "NaN", "N/A", "None", "n\\a", "  none ", " nan"]
    kept = ["null", "NA", "-", "nonesuch", "banana", "\tnone"]
    df = spark.createDataFrame([(v,) for v in missing + kept], "s string")
    rows = df.select("s", is_disguised_missing("s").alias("d"), nullify_disguised("s").alias("v")).collect()
    for r in rows:
        if r["s"] in missing:
            assert r["d"] and r["v"] is None
        else:
            assert not r["d"] and r["v"] == r["s"].strip(" ")


def test_usual_and_odd_spellings_of_one_number(spark):
    texts = ["1234.5", "$1,234.5", " $ 1,234.50 ", "1,2,34.5", "1234.5%", "(1,234.5)"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    assert [tuple(r) for r in df.select(parse_numeric_text("s"), parse_numeric_text("s", "strip")).collect()] == [(1234.5, 1234.5)] * 6
