"""Incremental ingest and durable first-wins dedupe over landed files.

Both jobs run as ``availableNow`` streams: every run reads only the files
landed since the checkpoint, then stops.  The file sink and the
checkpoint together make each run exactly-once, so any split into runs,
stops and restarts gives the same final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from quarry.functions import json as J
from quarry.functions.text import strip
from quarry.operators.catalog import CRAWL_ORDER
from quarry.operators.hazards import ALERT_FIELDS, flatten_alerts
from quarry.operators.ranking import top_n_per_group

ID_PARTS = 256  # parts of a table that keeps one row for each id
VERSION_ORDER = ["sent_at", "slice_start", "page_no", "location", "feature_no", "payload"]


def _source(spark: SparkSession, source_dir: str, schema: StructType, glob: str | None,
            max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source_dir)


def ingest_incremental(spark: SparkSession, source_dir: str, target_dir: str, checkpoint_dir: str,
                       schema: StructType, glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Append every newly landed file's rows to ``target_dir`` once.

    Files are taken oldest first; the checkpoint records which files were
    read and the file sink's log records which output files were committed,
    so a restart neither loses nor repeats rows.  Returns the target table
    (committed files only).
    """
    stream = _source(spark, source_dir, schema, glob, max_files_per_trigger)
    query = (stream.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start(target_dir))
    query.awaitTermination()
    return spark.read.parquet(target_dir)


def product_id(payload_col: str = "payload"):
    """The crawl product id: ``sku``, else ``pid``, else ``productSku``, the
    first whose value is not null and not empty after stripping."""
    v = J.parse(F.col(payload_col))
    picks = []
    for k in ["sku", "pid", "productSku"]:
        t = J.string_field(v, J.key_path(k))
        picks.append(F.when(strip(t) != "", t))
    return F.coalesce(*picks)


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def append_leading(rows: DataFrame, target_dir: str, key: str, order: list[str], newest: bool = False) -> None:
    """Append each key's leading row of a batch if it leads those in the target too.

    The leading row is the first by ``order``, or the last with ``newest``; nulls count as
    smallest.  Rows without a key are left out.  The target is partitioned by a hash of the
    key, and only the parts that hold keys of this batch are read.  Replaying a batch after
    a failure appends nothing twice.  An older leader stays in the target, so readers take
    the leading row of each key with :func:`leading_rows`.
    """
    firsts = leading_rows(rows.filter(F.col(key).isNotNull()), key, order, newest).withColumn(
        "id_part", F.pmod(F.xxhash64(key), F.lit(ID_PARTS)).cast("int")).persist()
    try:
        existing = _read_or_none(rows.sparkSession, target_dir)
        new = firsts
        if existing is not None:
            touched = [row[0] for row in firsts.select("id_part").distinct().collect()]
            best = F.max if newest else F.min
            seen = (existing.filter(F.col("id_part").isin(touched))
                    .groupBy(key).agg(best(F.struct(*order)).alias("_seen")))
            own = F.struct(*order)
            leads = own > F.col("_seen") if newest else own < F.col("_seen")
            new = firsts.join(seen, key, "left").filter(F.col("_seen").isNull() | leads).drop("_seen")
        new.repartition("id_part").write.mode("append").partitionBy("id_part").parquet(target_dir)
    finally:
        firsts.unpersist()


def leading_rows(rows: DataFrame, key: str, order: list[str], newest: bool = False) -> DataFrame:
    """The first row of each key by ``order``, or the last with ``newest``."""
    ranks = [F.desc_nulls_last(c) if newest else F.asc_nulls_first(c) for c in order]
    return top_n_per_group(rows, [key], ranks, 1, name="_first").drop("_first")


def dedupe_batch(batch: DataFrame, target_dir: str) -> None:
    """Append each product's first row in crawl order to the product table."""
    keyed = batch.withColumn("product_id", product_id()).select(
        "product_id", *dict.fromkeys([*CRAWL_ORDER, "keyword", "retrieved_at", "payload"]))
    append_leading(keyed, target_dir, "product_id", CRAWL_ORDER)


def stream_dedupe(spark: SparkSession, source_dir: str, target_dir: str, checkpoint_dir: str,
                  schema: StructType, glob: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Read crawled responses as a stream and return the first row of each product id.

    The target table is the durable set of seen ids and the stream checkpoint is the
    crawl position.  The result is the same for any order in which files land.
    """
    stream = _source(spark, source_dir, schema, glob, max_files_per_trigger)
    query = (stream.writeStream.foreachBatch(lambda df, _epoch: dedupe_batch(df, target_dir))
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()
    existing = _read_or_none(spark, target_dir)
    if existing is None:
        return spark.createDataFrame([], "product_id string, keyword string, retrieved_at timestamp_ntz, payload string")
    return leading_rows(existing, "product_id", CRAWL_ORDER).select("product_id", "keyword", "retrieved_at", "payload")


def alert_batch(pages: DataFrame, number: int, target_dir: str, aside_dir: str) -> None:
    """Append the newest version of each alert of a batch; alerts without id go to ``aside_dir``."""
    alerts = flatten_alerts(pages, keep_payload=True)
    # a date must come first, because a bare time would be read as one of today
    sent = F.when(F.col("sent").rlike(r"^\s*\d{4}-"), F.col("sent").try_cast("timestamp"))
    alerts = alerts.withColumn("sent_at", sent)
    named = F.coalesce(F.col("id") != "", F.lit(False))
    append_leading(alerts.filter(named), target_dir, "id", VERSION_ORDER, newest=True)
    alerts.filter(~named).drop("payload").write.mode("overwrite").parquet(f"{aside_dir}/batch={number}")


def current_alerts(spark: SparkSession, source_dir: str, target_dir: str, checkpoint_dir: str, aside_dir: str,
                   schema: StructType, glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read newly landed feed pages as a stream and return the newest version of every alert.

    The newest version was sent last; an alert without a readable time is older than any
    other.  The result is the same for any order in which pages land, any split into runs
    and after restarts.
    """
    stream = _source(spark, source_dir, schema, glob, max_files_per_trigger)
    query = (stream.writeStream.foreachBatch(lambda df, number: alert_batch(df, number, target_dir, aside_dir))
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()
    columns = ["id", "location", "slice_start", *(f for f in ALERT_FIELDS if f not in ("urgency", "certainty", "effective")), "geometry"]
    existing = _read_or_none(spark, target_dir)
    if existing is None:
        return spark.createDataFrame([], ", ".join(f"{c} {'timestamp' if c == 'slice_start' else 'string'}" for c in columns))
    return leading_rows(existing, "id", VERSION_ORDER, newest=True).select(columns)
