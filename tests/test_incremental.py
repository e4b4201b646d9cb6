"""Runs that resume: streams over landed files, the book index and batch
publishing, split into runs and restarted."""

import os

import pytest
from pyspark.sql import functions as F

from helpers import rows_of
from quarry.plans import streams
from quarry.streaming import incremental


def land(spark, df, folder, name, order_col, parts):
    """Write ``df`` as ``parts`` single Parquet files, oldest rows first, each
    with a later modification time than the one before."""
    import glob
    import time
    from pyspark.sql import Window
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for p in range(1, parts + 1):
        tmp = os.path.join(folder, f"_tmp{p}")
        ranked.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(tmp)
        out = os.path.join(folder, f"{name}_{p:03d}.parquet")
        os.rename(glob.glob(os.path.join(tmp, "part-*.parquet"))[0], out)
        t = time.time() - 1000 + p
        os.utime(out, (t, t))
        paths.append(out)
    return paths


def test_incremental_ingest_runs_and_restarts(spark, sf001, scratch):
    src = spark.read.parquet(f"{sf001}/stage_records.parquet")
    staging, landed = os.path.join(scratch, "staging"), os.path.join(scratch, "landed")
    os.makedirs(staging)
    os.makedirs(landed)
    files = land(spark, src, staging, "stage", "landed_at", 4)
    target, ck = os.path.join(scratch, "target"), os.path.join(scratch, "ck")
    schema = src.schema
    for i, f in enumerate(files):
        os.rename(f, os.path.join(landed, os.path.basename(f)))
        incremental.ingest_incremental(spark, landed, target, ck, schema, max_files_per_trigger=1)
        if i == 1:
            incremental.ingest_incremental(spark, landed, target, ck, schema)
    out = incremental.ingest_incremental(spark, landed, target, ck, schema)
    assert rows_of(out.select(*src.columns)) == rows_of(src)


def test_stream_dedupe_matches_batch_first_rows(spark, sf001, scratch):
    src = spark.read.parquet(f"{sf001}/catalog_pages.parquet")
    staging, landed = os.path.join(scratch, "staging"), os.path.join(scratch, "landed")
    os.makedirs(staging)
    os.makedirs(landed)
    files = land(spark, src, staging, "pages", "retrieved_at", 3)
    target, ck = os.path.join(scratch, "target"), os.path.join(scratch, "ck")
    for f in files:
        os.rename(f, os.path.join(landed, os.path.basename(f)))
        out = incremental.stream_dedupe(spark, landed, target, ck, src.schema)
    out = incremental.stream_dedupe(spark, landed, target, ck, src.schema)
    from quarry.operators.catalog import CRAWL_ORDER, first_per_key
    keyed = src.withColumn("product_id", incremental.product_id()).filter(F.col("product_id").isNotNull())
    want = first_per_key(keyed, "product_id", CRAWL_ORDER).select("product_id", "keyword", "retrieved_at", "payload")
    assert out.count() == out.select("product_id").distinct().count()
    assert rows_of(out) == rows_of(want)


def test_stream_dedupe_reads_only_the_parts_with_ids_of_the_batch(spark, scratch):
    import datetime as dt
    import glob
    schema = "payload string, keyword string, keyword_no int, page int, pos int, retrieved_at timestamp"

    def batch(ids, hour):
        rows = [(f'{{"sku": "{i}"}}', "k", 1, 1, 1, dt.datetime(2024, 1, 1, hour)) for i in ids]
        return spark.createDataFrame(rows, schema)

    target = os.path.join(scratch, "target")
    incremental.dedupe_batch(batch(range(400), 5), target)
    part = spark.read.parquet(target).filter("product_id = '7'").first()["id_part"]
    for path in glob.glob(f"{target}/id_part=*/*.parquet"):
        if f"id_part={part}/" not in path:
            with open(path, "r+b") as file:  # made-up damage: reading this part would fail
                file.seek(4)
                file.write(b"damaged!" * 20)
    with pytest.raises(Exception):
        spark.read.parquet(target).select("payload").collect()
    incremental.dedupe_batch(batch([7], 6), target)
    kept = spark.read.schema(spark.read.parquet(f"{target}/id_part={part}").schema).parquet(f"{target}/id_part={part}")
    assert kept.filter("product_id = '7'").count() == 1
    incremental.dedupe_batch(batch([7], 4), target)
    assert spark.read.parquet(f"{target}/id_part={part}").filter("product_id = '7'").count() == 2


@pytest.mark.parametrize("files", [None, 3])
def test_streams_read_tables_of_one_file_and_of_several(spark, scratch, files):
    import datetime as dt
    import glob
    at = dt.datetime(2024, 1, 1)
    # made-up rows: every second one is repeated, products and alerts have five ids
    tables = {
        "stage_records": spark.createDataFrame([(i // 2, at) for i in range(20)], "row_no bigint, landed_at timestamp"),
        "catalog_pages": spark.createDataFrame([(f'{{"sku": "{i % 5}"}}', "k", 1, 1, i, at) for i in range(20)],
                                               "payload string, keyword string, keyword_no int, page int, pos int, retrieved_at timestamp"),
        "alert_pages": spark.createDataFrame([("PA", at, i, f'{{"type": "Feature", "properties": {{"id": "{i % 5}"}}}}') for i in range(20)],
                                             "location string, slice_start timestamp, page_no int, payload string")}
    landed = os.path.join(scratch, "landed")
    for name, rows in tables.items():
        rows.repartition(files or 1).write.parquet(os.path.join(landed if files else scratch, f"{name}.parquet"))
        if not files:
            os.makedirs(landed, exist_ok=True)
            os.rename(glob.glob(os.path.join(scratch, f"{name}.parquet", "part-*"))[0], os.path.join(landed, f"{name}.parquet"))
    for _ in range(2):
        assert rows_of(streams.stage_incremental_ingest(spark, landed)) == rows_of(tables["stage_records"])
        assert sorted(r.product_id for r in streams.catalog_stream_dedupe(spark, landed).collect()) == list("01234")
        assert sorted(r.id for r in streams.alert_current_table(spark, landed).collect()) == list("01234")
