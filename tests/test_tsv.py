"""Tab-separated tables read back as written."""

import datetime as dt
import random

from tablescrub.sources.records import read_records
from tablescrub.sources.tsv import read_tsv, write_tsv


def test_odd_text_survives(spark, scratch):
    texts = ["plain", "\ttabs at the ends\t", " spaces ", "two\nlines", "carriage\r\nreturn", 'a "quoted" word', "back\\slash", "é😀", '"']
    rows = [(i, t, i / 3, dt.datetime(2024, 2, 29, 23, 59, 59, 123456)) for i, t in enumerate(texts)] + [(99, None, None, None)]
    df = spark.createDataFrame(rows, "id long, text string, x double, at timestamp_ntz")
    write_tsv(df, f"{scratch}/t")
    assert sorted(map(tuple, read_tsv(spark, f"{scratch}/t", df.schema).collect())) == rows


def test_one_file_is_read_in_many_splits(spark, scratch):
    # Made-up text in which quotes, tabs and line breaks stand anywhere, also right at the ends of values.
    rng = random.Random(4)
    piece = lambda: rng.choice(["a", "word ", '"', '""', "\n", "\t", "\n\n", "é", " ", "5\" pipe", "x" * rng.randint(1, 300)])
    rows = [(i, "".join(piece() for _ in range(rng.randint(1, 12))), rng.random(), "".join(piece() for _ in range(rng.randint(1, 4)))) for i in range(1500)]
    rows += [(5000, "long\n" * 3000, 0.5, "runs over several splits"), (5001, "plain", 0.25, "last")]
    df = spark.createDataFrame(rows, "id int, text string, share double, note string")
    write_tsv(df, f"{scratch}/one", single_file=True)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        assert read_records(spark, f"{scratch}/one").select("split").distinct().count() > 20
        table = read_tsv(spark, f"{scratch}/one")
        assert table.schema.simpleString() == df.schema.simpleString()
        assert sorted(map(tuple, table.collect())) == rows
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_files_of_other_programs(spark, scratch):
    with open(f"{scratch}/a.tsv", "w", newline="") as f:
        f.write('\ufeffid\t"the\nname"\tday\tnone\r\n1\t5" pipe\t2024-02-29\t\r\n\r\n2\t"a\r\nb"\t2024-03-01\t\r\n3\r\n')
    table = read_tsv(spark, f"{scratch}/a.tsv")
    assert [(n, t) for n, t in table.dtypes] == [("id", "int"), ("the\nname", "string"), ("day", "date"), ("none", "string")]
    assert [r[0] for r in table.orderBy("id").collect()] == [1, 2, 3]
    assert table.where("id = 1").first()[1:] == ('5" pipe', dt.date(2024, 2, 29), None)
