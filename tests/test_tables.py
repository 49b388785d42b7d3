import os
from kiln.sources.delimited import overwrite_directory


def test_overwrite_directory_replaces_everything(spark, tmp_dir):
    out = os.path.join(tmp_dir, "out")
    spark.createDataFrame([("old",)], "value string").write.text(out)
    df = spark.createDataFrame([("007", 1, 2, 3)], "phone string, up_flow long, down_flow long, sum_flow long")
    overwrite_directory(df, out, "csv", sep="\t", header="false")
    back = spark.read.schema("phone string, up_flow long, down_flow long, sum_flow long").option("sep", "\t").csv(out)
    assert [tuple(r) for r in back.collect()] == [("007", 1, 2, 3)]
