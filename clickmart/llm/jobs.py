"""Runnable jobs of the training-data operators over a table folder.

Each job takes (spark, tables), where ``tables`` holds the datasets as ``<name>.parquet``, applies one
operator to a whole table with its default parameters, and returns one result row per document, query or
sequence. Long outputs (token ids, texts) are returned as counts and SHA-256 digests, so that results can
be compared between runs and systems.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.llm import (
    alignment, byte_pairs, exact_dedup, filter_audit, languages, licences, mixing, near_duplicates, neighbours,
    sentence_pieces, substrings, toxicity, training_order,
)
from clickmart.session import configure, new_run_dir, store_rows
from clickmart.sources.tables import table_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
PIECE_FILE = "piece_bpe_32k.model"
BYTE_FILE = "byte_bpe_50k.json"


# Rows and bytes that a Python task gets at once, so that long texts don't add up.
BATCH = {"maxRecordsPerBatch": 4000, "maxBytesPerBatch": 16 << 20}


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    configure(spark)
    for setting, most in BATCH.items():
        spark.conf.set(f"spark.sql.execution.arrow.{setting}", str(most))
    return spark.read.parquet(table_path(tables, name))


def tokenizer_file(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def rank_file() -> str:
    """The byte-level vocabulary's rank file."""
    return tokenizer_file(RANK_FILE)


def mix_by_source(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a mix by source weight takes."""
    return mixing.mix_sources(read(spark, tables, "documents"))


def encode_and_decode(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts and digests of every document's token ids and of the bytes they decode to."""
    return token_digests(read(spark, tables, "documents"))


def token_digests(docs: DataFrame) -> DataFrame:
    encoded = byte_pairs.encode_texts(docs, rank_file())
    listed = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    digests = encoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"), "token_ids"
    )
    return byte_pairs.decode_tokens(digests, rank_file()).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")
    )


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """For each document, the copy of its text that stays and the number of copies."""
    return exact_dedup.find_copies(read(spark, tables, "documents"))


def _hash_of_id(modulus: int):
    """A fixed split of documents by the CRC-32 of their ids as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus


def predict_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read(spark, tables, "documents")
    held_out = _hash_of_id(4) == 2
    model = languages.train_languages(docs.where(~held_out))
    return languages.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def licence_notices(spark: SparkSession, tables: str) -> DataFrame:
    """Places of licence phrases in every document, and the labels of the notices it carries."""
    found = licences.find_notices(read(spark, tables, "documents"))
    plain = F.filter("matches", lambda m: m["plain"])
    listed = lambda matches: F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(plain).cast("long").alias("n_base"),
        F.array_min(plain["first_word"]).alias("first_word"),
        F.array_max(plain["first_word"]).alias("last_word"),
        listed(plain).alias("base_labels"),
        listed(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.col("matches")["score"]), F.lit(0.0)).alias("score"),
    )


def toxicity_model(spark: SparkSession, tables: str) -> toxicity.ToxicityModel:
    """A model learned from four fifths of the labelled documents."""
    docs, labels = read(spark, tables, "documents"), read(spark, tables, "labels").where(_hash_of_id(5) != 0)
    return toxicity.train_toxicity(docs.select("doc_id", "text").join(labels.select("doc_id", "toxic"), "doc_id"))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The toxicity of every document."""
    scores = toxicity.score_toxicity(read(spark, tables, "documents"), toxicity_model(spark, tables))
    return scores.select(
        "doc_id", (_hash_of_id(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates.find_near_duplicates(read(spark, tables, "documents"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding among all others."""
    vectors = read(spark, tables, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))


def training_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as binary token shards in a shuffled training order; one row per sequence."""
    encoded = byte_pairs.encode_texts(read(spark, tables, "documents"), rank_file())
    end_token = 50_256  # The first id after the vocabulary.
    return training_order.write_training_order(encoded, new_run_dir(spark, "training-order"), key=1, end_token=end_token)


def repeated_substrings(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur more than once."""
    cleaned = substrings.remove_repeated(read(spark, tables, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["begin"])
    return cleaned.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def filter_interactions(spark: SparkSession, tables: str) -> DataFrame:
    """What five quality filters remove from each source, in every order, and which good documents that costs."""
    failed = filter_audit.quality_failures(read(spark, tables, "documents"))
    labels = read(spark, tables, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    names = zip("ABCDE", ("short", "repetitive", "capitals", "symbols", "copy"))
    return filter_audit.audit_filters(
        failed.join(labels, "doc_id", "left"),
        {letter: F.col(name) for letter, name in names},
        part="part",
        measures={"good": F.col("good"), "toxic": F.col("toxic")},
    )


def encode_and_decode_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts and digests of every document's SentencePiece ids and of the text they decode to."""
    model_file = tokenizer_file(PIECE_FILE)
    encoded = sentence_pieces.encode_pieces(read(spark, tables, "documents"), model_file)
    listed = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    digests = encoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"), "token_ids"
    )
    return sentence_pieces.decode_pieces(digests, model_file).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")
    )


def align_tokenizers(spark: SparkSession, tables: str) -> DataFrame:
    """How byte-level BPE ids and SentencePiece ids fit together in every document.

    ``n_best`` and ``count_sum`` tell how usual the document's links between ids are in the whole table.
    """
    aligned = alignment.align_tokens(read(spark, tables, "documents"), tokenizer_file(BYTE_FILE), tokenizer_file(PIECE_FILE))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = store_rows(aligned.withColumn("groups", digest), "aligned-tokens", compression="zstd")
    rated = alignment.rate_links(aligned, alignment.count_links(aligned))
    n_groups = F.size("left_links").cast("long")
    return rated.select(
        "doc_id",
        F.col("n_left").alias("n_a"),
        F.col("n_right").alias("n_b"),
        n_groups.alias("n_groups"),
        n_groups.alias("n_links"),  # The last tokens of each group, and no others, end together.
        "n_best",
        "count_sum",
        F.col("groups").alias("groups_sha256"),
    )
