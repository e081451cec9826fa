"""From raw documents to a clean, mixed and encoded training corpus.

Each stage takes the session, the documents so far and the raw folder.  Its
result is stored and read again before the next one starts, so a lost
executor repeats a part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm import language, mixing, pieces, repeats, simhash
from ridelake.llm.ordering import stored
from ridelake.sources.tables import read_table


def with_known_language(spark: SparkSession, docs: DataFrame, raw: str) -> DataFrame:
    """Documents whose text has a language; those without a letter go."""
    found = language.with_language(docs, "_language")
    return found.where(F.col("_language")["lang"] != language.UNKNOWN).select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, raw: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, raw: str) -> DataFrame:
    """Texts without what occurs earlier; ``n_chars`` follows, and texts with nothing left go."""
    cut = repeats.cut_repeats(docs)
    changed = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    columns = [changed[c].alias(c) if c in changed else F.col(c) for c in docs.columns]
    return cut.where("n_removed = 0 OR kept_text <> ''").select(*columns)


def mixed(spark: SparkSession, docs: DataFrame, raw: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights."""
    return mixing.mixed_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, raw: str) -> DataFrame:
    """The ids of each document's text."""
    return pieces.encode_documents(docs, pieces.model_path()).select("doc_id", "source", "n_ids", "ids", "round_trip")


STAGES = [
    ("language identification", with_known_language),
    ("near duplicates", without_near_copies),
    ("repeated passages", without_repeats),
    ("source mix", mixed),
    ("encoding", encoded),
]


def run(spark: SparkSession, raw: str) -> DataFrame:
    """All stages over the raw documents."""
    docs = read_table(spark, raw, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, raw), f"corpus-{name.replace(' ', '-')}")
    return docs
