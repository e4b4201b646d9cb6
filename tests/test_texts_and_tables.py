"""Text inputs, unions of differing layouts and SQL table sinks, on small
inputs built here (including blank lines, CRLF and type conflicts)."""

import os

from pyspark.sql import functions as F

from quarry.operators.combine import union_inputs
from quarry.sinks.tables import write_documents, write_table


def test_union_inputs_missing_and_conflicting_columns(spark):
    a = spark.createDataFrame([(1, "x")], "id int, name string")
    b = spark.createDataFrame([("2", 3.5)], "id string, score double")
    out = union_inputs([a, b])
    assert dict(out.dtypes) == {"id": "string", "name": "string", "score": "double"}
    assert sorted(tuple(r) for r in out.collect()) == [("1", "x", None), ("2", None, 3.5)]


def test_table_sinks(spark, scratch):
    df = spark.createDataFrame([(1, "a", None), (2, "b", [1, 2])], "id int, name string, tags array<int>")
    write_table(df, "quarry_rows", "replace", os.path.join(scratch, "rows"))
    write_table(df, "quarry_rows", "append", os.path.join(scratch, "rows"))
    assert spark.table("quarry_rows").count() == 4
    write_table(df.limit(1), "quarry_rows", "replace", os.path.join(scratch, "rows"))
    assert spark.table("quarry_rows").count() == 1
    write_documents(df, "quarry_docs", "id", os.path.join(scratch, "docs"))
    docs = dict(spark.table("quarry_docs").select("doc_id", "document").collect())
    assert docs[1] == '{"id":1,"name":"a","tags":null}'
    assert docs[2] == '{"id":2,"name":"b","tags":[1,2]}'
    spark.sql("DROP TABLE quarry_rows")
    spark.sql("DROP TABLE quarry_docs")


def test_rdb_lines_keep_order_and_numbers(spark, scratch):
    from quarry.plans.hazards import read_rdb_lines
    path = os.path.join(scratch, "g.rdb")
    with open(path, "w") as fh:
        fh.write("# comment\nsite_no\tstation_nm\n5s\t15s\n\n01\tA\n")
    got = [tuple(r) for r in read_rdb_lines(spark, path).orderBy("line_no").collect()]
    assert [(n, line) for _, n, line in got] == [(1, "# comment"), (2, "site_no\tstation_nm"), (3, "5s\t15s"),
                                                 (4, ""), (5, "01\tA"), (6, "")]


def test_bucketed_row_number_matches_row_number_with_a_hot_group(spark):
    from pyspark.sql import Window
    from quarry.operators.ranking import bucketed_row_number
    # One group holds most rows; ties in the order column are broken by id.
    rows = [("hot", i % 97, i) for i in range(3000)] + [("cold", i % 5, i) for i in range(40)] + [(None, 1, 1)]
    df = spark.createDataFrame(rows, "g string, t int, id int")
    got = bucketed_row_number(df, ["g"], F.floor(F.col("t") / 10), [F.col("t"), F.col("id")], "rn")
    w = Window.partitionBy("g").orderBy("t", "id")
    want = df.withColumn("rn", F.row_number().over(w))
    assert sorted((tuple(r) for r in got.collect()), key=repr) == sorted((tuple(r) for r in want.collect()), key=repr)
