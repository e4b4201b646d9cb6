"""The corpus pipeline over the small and the odd tables."""

from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from quarry.sources.tables import read_table


def test_stages_only_remove_or_repeat_documents(spark, odd_dir, tmp_path):
    docs = read_table(spark, odd_dir, "documents")
    known = set(docs.collect())
    for name, stage in STAGES[:-1]:
        before = docs.count()
        stage(spark, docs, odd_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert set(docs.collect()) <= known
        assert docs.count() > 0.8 * before


def test_stages_keep_own_columns_with_clashing_names(spark, odd_dir):
    own = {"score": 7, "kept": 8, "weight": 9, "n_words": -7, "_source": 10, "_from": 11, "block": 12, "own": 13}
    docs = read_table(spark, odd_dir, "documents").withColumns({name: F.lit(value) for name, value in own.items()})
    for name, stage in STAGES[:-1]:
        found = stage(spark, docs, odd_dir)
        assert found.columns == docs.columns
        assert [tuple(r) for r in found.select(*own).distinct().collect()] == [tuple(own.values())], name


def test_pipeline_packs_full_sequences(spark, sf001):
    total = run(spark, sf001).groupBy("sequence_id").sum("length").toPandas()["sum(length)"]
    assert total.max() == 4096 and (total == 4096).mean() > 0.8
