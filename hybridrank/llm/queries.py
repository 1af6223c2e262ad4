"""The corpus jobs: each applies one operator to a whole table and returns its digest columns.

Every job takes the session and the folder that holds the tables as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hybridrank.llm import bpe, collocations, language, line_dedup, near_duplicates, ngram_model, packing, quality_rules, secrets, topk, toxicity


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _in_fold(count: int, fold: int):
    """Whether a document falls into one of ``count`` folds by the checksum of its id; false for a null id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % count == fold, F.lit(False))


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts, posterior and verdict for each document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    rated = quality_rules.rate_quality(spark, quality_rules.measure_texts(docs).drop("text"))
    return rated.select("doc_id", *quality_rules.MEASURES[:5], "base_failed", "kept", "quality")


def near_duplicates_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of each document, named by its smallest member."""
    return near_duplicates.near_duplicate_groups(spark, _table(spark, data_dir, "documents"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text without the lines that other places keep, and how many lines went and stayed."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(spark, docs)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products for every 50th vector id, against all other vectors."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return topk.nearest_rows(spark, vectors, vectors.where("vec_id % 50 = 0"), 5)


def text_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bigram and unigram log10 probabilities of each document, learnt from six of seven folds."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text").withColumn("held_out", _in_fold(7, 2))
    model = ngram_model.learn_bigrams(spark, docs.where("not held_out"))
    scored = ngram_model.score_texts(spark, docs, model)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    pieces = packing.pack_documents(spark, _table(spark, data_dir, "documents"), _tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def text_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of each document, learnt from three of four folds."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang").withColumn("held_out", _in_fold(4, 2))
    found = language.identify_language(spark, docs.select("doc_id", "text", "held_out"), docs.where("not held_out"))
    return found.select("doc_id", "held_out", "lang_pred", "score")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many secrets of each kind each document holds, and where."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    spans = F.col("secret_spans")

    def listed(chosen):
        return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def of(kind: str):
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")

    by_pattern = F.filter(spans, lambda s: s["kind"] != "random")
    return secrets.find_secrets(spark, docs).select(
        "doc_id", of("assign").alias("n_assign"), of("access").alias("n_access"), of("hex").alias("n_hex"),
        F.sha2(listed(by_pattern), 256).alias("base_sha256"), listed(spans).alias("spans"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = bpe.encode_texts(spark, docs, _tokenizer()).drop("text")
    decoded = bpe.decode_ids(spark, encoded, _tokenizer())
    return decoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"))


def ranked_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words occur together most in excess of chance, with the counts behind their scores."""
    return collocations.collocations(spark, _table(spark, data_dir, "documents"))


def text_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of each document, learnt from the labels of two of three folds."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text").withColumn("held_out", _in_fold(3, 1))
    labels = _table(spark, data_dir, "labels").select("doc_id", "toxic").where(~_in_fold(3, 1))
    scored = toxicity.score_toxicity(spark, docs, toxicity.learn_toxicity(spark, docs, labels))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
