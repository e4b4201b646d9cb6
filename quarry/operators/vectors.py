"""Text embeddings and vector similarity ranking."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF, Normalizer, RegexTokenizer, StandardScaler, Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ranking import global_rank


def hashed_embeddings(df: DataFrame, text_col: str = "text", dims: int = 256, id_col: str = "doc_id") -> DataFrame:
    """A unit-length embedding per text by feature hashing of word tokens.

    An offline encoder that needs no model files: lower-cased letter/digit
    tokens are hashed into ``dims`` buckets (MLlib ``HashingTF``) and the
    counts are L2-normalised.  Texts without tokens get a null embedding.
    A model-backed encoder can replace it through :func:`embed_with`.
    """
    tok = RegexTokenizer(inputCol="_t", outputCol="_tokens", pattern=r"[^\p{L}\p{N}]+", toLowercase=True)
    tf = HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=dims)
    norm = Normalizer(inputCol="_tf", outputCol="_unit", p=2.0)
    staged = df.select(id_col, F.coalesce(F.col(text_col), F.lit("")).alias("_t"))
    out = norm.transform(tf.transform(tok.transform(staged)))
    arr = vector_to_array("_unit", "float32")
    has_tokens = F.size(F.filter("_tokens", lambda t: t != "")) > 0
    return out.select(id_col, F.when(has_tokens, arr).alias("embedding"))


def _rarest_count(tokens: DataFrame, most_words: int) -> int:
    """The smallest power of two that at most ``most_words`` words reach with their counts."""
    counts = tokens.select(F.explode("_tokens").alias("word")).groupBy("word").count()
    sizes = counts.groupBy(F.length(F.bin("count")).alias("bits")).agg(F.count(F.lit(1)).alias("words"))
    total, least = 0, 1 << 30
    for row in sizes.orderBy(F.desc("bits")).collect():
        total += row["words"]
        if total > most_words:
            break
        least = 1 << (row["bits"] - 1)
    return least


def trained_embeddings(df: DataFrame, text_col: str = "text", dims: int = 64, id_col: str = "doc_id",
                       most_words: int = 200_000, rounds: int = 5) -> DataFrame:
    """A unit-length embedding per text from word vectors trained on these texts.

    Words that occur in the same surroundings get similar vectors (MLlib ``Word2Vec``), so
    texts on one subject are close even without a common word.  A text is the mean of its
    words, less the mean of all texts.  Only the ``most_words`` most frequent words at most
    have vectors, which bounds the model; a text with none of them gets its hashed word
    counts instead, and one without words a null embedding.
    """
    tokenizer = RegexTokenizer(inputCol="_t", outputCol="_tokens", pattern=r"[^\p{L}\p{N}]+", toLowercase=True)
    tokens = tokenizer.transform(df.select(id_col, F.coalesce(F.col(text_col), F.lit("")).alias("_t")))
    known = tokens.filter(F.size("_tokens") > 0)
    hashed = Pipeline(stages=[HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=dims),
                              Normalizer(inputCol="_tf", outputCol="_hashed", p=2.0)]).fit(tokens).transform(tokens)
    plain = vector_to_array("_hashed", "float32")
    if known.isEmpty():
        return hashed.select(id_col, F.when(F.size("_tokens") > 0, plain).alias("embedding"))
    words = Word2Vec(inputCol="_tokens", outputCol="_mean", vectorSize=dims, seed=1, maxIter=rounds,
                     minCount=_rarest_count(tokens, most_words),
                     numPartitions=max(1, min(known.count() // 1000, df.sparkSession.sparkContext.defaultParallelism)))
    encoder = Pipeline(stages=[words, StandardScaler(inputCol="_mean", outputCol="_centred", withMean=True, withStd=False),
                               Normalizer(inputCol="_centred", outputCol="_unit", p=2.0)]).fit(known)
    found = encoder.transform(hashed)
    trained = F.exists(vector_to_array("_mean"), lambda x: x != 0) & F.exists(vector_to_array("_unit"), lambda x: x != 0)
    return found.select(id_col, F.when(trained, vector_to_array("_unit", "float32"))
                        .when(F.size("_tokens") > 0, plain).alias("embedding"))


def embed_with(df: DataFrame, encoder_udf, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Embeddings from a caller-supplied batch encoder (for example a
    ``predict_batch_udf`` around a sentence-embedding model)."""
    return df.select(id_col, encoder_udf(F.col(text_col)).alias("embedding"))


def max_similarity(vectors: DataFrame, query_ids: list[int], id_col: str = "vec_id",
                   vec_col: str = "embedding") -> DataFrame:
    """Rank every non-query vector by its largest dot product with a query.

    The queries are the rows named by ``query_ids``; their vectors are read as
    one scalar subquery, so their size is bounded by the parameter list.
    Only queries of the candidate's length count; the score is null when the
    candidate is null or no query has its length.
    """
    ids = [int(i) for i in query_ids]
    queries = vectors.filter(F.col(id_col).isin(ids) & F.col(vec_col).isNotNull())
    qs = queries.select(F.collect_list(F.col(vec_col).cast("array<double>"))).scalar()
    cands = vectors.filter(~F.col(id_col).isin(ids)).withColumn("_qs", qs)
    e = F.col(vec_col).cast("array<double>")
    same_len = F.filter("_qs", lambda q: F.size(q) == F.size(e))
    dots = F.transform(same_len, lambda q: F.aggregate(F.zip_with(q, e, lambda a, b: a * b), F.lit(0.0),
                                                       lambda acc, x: acc + x))
    scored = cands.select(id_col, F.when(e.isNotNull(), F.array_max(dots)).alias("score"))
    ranked = global_rank(scored, [F.desc_nulls_last("score"), F.asc(id_col)])
    return ranked.select(id_col, "score", F.col("rank").cast("int").alias("rank"))
