"""Corpus jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm import (
    conversations,
    embeddings,
    html_text,
    licenses,
    mixing,
    packing,
    pii,
    quality,
    simhash,
    suffixes,
    warc,
)
from retailflow.session import configure, work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_definition(folder: str | None = None) -> str:
    """The word-end tokenizer of the folder (``TOKENIZER_DIR`` unless given).

    A few MB, read once and sent to the tasks with their code.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of the rest."""
    kept = suffixes.remove_repeats(_table(spark, folder, "documents"))
    return kept.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures and the verdict for every document."""
    return quality.repetition_report(_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document, as counts and positions."""
    return pii.personal_data_report(_table(spark, folder, "documents"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), shingle=3, max_distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's tokens in sequences of 4096."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_definition())


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents mixed so that small sources weigh more than their size."""
    return mixing.mix_sources(_table(spark, folder, "documents"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and group of every embedding."""
    found = embeddings.link_embeddings(_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, then look each up and read it back."""
    pages, archive = _table(spark, folder, "pages"), work_dir(spark, "archive")
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    warc.write_index(warc.write_archives(pages, archive, captured=now), archive)
    return warc.read_pages(pages, archive)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(_table(spark, folder, "pages"))


def training_chats(spark: SparkSession, folder: str) -> DataFrame:
    """All logged conversations that are no snapshot of a longer one, rendered."""
    return conversations.render_conversations(_table(spark, folder, "conversations"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that every document names or declares."""
    return licenses.find_licenses(_table(spark, folder, "documents"))
