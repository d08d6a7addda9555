"""CSV files come back exactly, however they are cut into blocks."""

import random

import pytest

from hinterland.sources.csv_files import load_csv

VALUES = ["plain", " spaced ", "", None, "a,b", 'say "hi"', "two\nlines", "old\r\nend", '"', '""', "\n", "007", "é–’", "null", "\\", '\\"']


def field(value):
    if value is None:
        return ""
    return '"' + value.replace('"', '""') + '"' if value == "" or set(value) & set(',"\r\n') else value


def write(path, rows, end, mark=""):
    lines = [mark + "key,text,note", *[",".join([str(k), field(t), field(n)]) for k, t, n in rows]]
    path.write_bytes((end.join(lines) + end).encode())


@pytest.mark.parametrize("end, mark, block", [("\n", "", "128m"), ("\r\n", "\ufeff", "128m"), ("\r\n", "\ufeff", "700"), ("\n", "", "97")])
def test_exact_values(spark, tmp_path, end, mark, block):
    draw = random.Random(block)
    rows = [(i, draw.choice(VALUES), draw.choice(VALUES)) for i in range(400)] + [(7, "again", None)] * 2
    rows.append((500, "long\n" * 200, "x"))  # a value over several blocks
    write(tmp_path / "one.csv", rows, end, mark)
    write(tmp_path / "two.csv", rows[:50], end, mark)
    sizes = {"spark.sql.files.maxPartitionBytes": block, "spark.sql.files.openCostInBytes": "0"}
    before = {key: spark.conf.get(key) for key in sizes}
    for key, value in sizes.items():
        spark.conf.set(key, value)
    try:
        schema = spark.createDataFrame([], "text string, key long, note string").schema
        found = load_csv(spark, str(tmp_path), schema).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sorted(map(tuple, found), key=repr) == sorted([(t, k, n) for k, t, n in rows + rows[:50]], key=repr)


def test_faults(spark, tmp_path):
    (tmp_path / "a.csv").write_text("key,text\nx,y\n")
    path = str(tmp_path / "a.csv")
    with pytest.raises(ValueError):
        load_csv(spark, path, spark.createDataFrame([], "key string, other string").schema)
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        load_csv(spark, path, spark.createDataFrame([], "key long, text string").schema).collect()
