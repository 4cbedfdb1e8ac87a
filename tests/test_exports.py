"""CSV results come back exactly as they were written."""

from __future__ import annotations

from pyspark.sql.types import StringType, StructField, StructType

from logweave.sources import exports


def test_awkward_strings_survive_csv(spark, tmp_path):
    # Made up for the test: blanks, quotes, separators, line breaks and control characters.
    values = [None, "", " ", " a ", '"', '""', ",", "a,b", "a\nb", "\\", '\\"', "\u0001", "\u0000", "NULL", "日本語 🙂", "\t"]
    schema = StructType([StructField("n", StringType()), StructField("value", StringType())])
    made = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], schema)
    exports.write_csv(made, str(tmp_path / "out"))
    got = {int(r["n"]): r["value"] for r in exports.read_csv(spark, str(tmp_path / "out"), schema).collect()}
    assert [got[i] for i in range(len(values))] == values
