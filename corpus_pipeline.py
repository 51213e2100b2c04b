"""Prepares a document table for language-model training, stage by stage.

Each stage takes the documents that the stage before it kept and returns those it keeps, with the same
columns; the last one returns token counts and digests. Stages are written as Parquet and read again, so a
run that stops can go on from the last finished stage and no plan spans two stages.

    run(spark, "s3a://bucket/tables")   # the folder holds documents.parquet and labels.parquet
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickmart.llm import jobs, toxicity
from clickmart.llm.exact_dedup import drop_copies
from clickmart.llm.mixing import apply_mix
from clickmart.llm.near_duplicates import drop_near_duplicates
from clickmart.session import store_rows


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the toxicity model, learned from the labelled ones, scores below 0.5."""
    return toxicity.drop_toxic(docs, jobs.toxicity_model(spark, tables))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each text: the one with the largest id."""
    return drop_copies(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents as often as the mix by source weight takes them: not at all, once or twice."""
    return apply_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token counts and digests of the documents' token ids and of the bytes they decode to."""
    return jobs.token_digests(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near-duplicate join", drop_similar),
    ("source mix", mix_sources),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = jobs.read(spark, tables, "documents")
    for name, stage in STAGES:
        docs = store_rows(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
