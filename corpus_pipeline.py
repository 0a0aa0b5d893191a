"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the stage before kept. ``docs``
has the columns of ``documents``: ``doc_id, text, lang, source, n_chars``. Rows may repeat and any
value may be null: null and blank texts have no language and go in the first stage, and of repeated
texts one stays after the third. An empty table gives an empty one in every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.language import fit_languages, held_out, identify
from marketlens.llm.mixing import mix_sources
from marketlens.llm.near_duplicates import drop_near_duplicates
from marketlens.llm.packing import pack_documents
from marketlens.llm.repeated_lines import drop_repeated_lines
from marketlens.llm.store import shared_folder
from marketlens.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts in no language that the labelled documents teach; fill in missing labels.

    Without any label there is nothing to tell languages by, and all texts stay.
    """
    model = fit_languages(docs.filter(~held_out(F.col("doc_id"))))
    if model is None:
        return docs.select(COLUMNS)
    return (identify(docs, model, COLUMNS).filter(~F.col("rejected"))
            .withColumn("lang", F.coalesce("lang", "lang_pred")).select(COLUMNS))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that other documents repeat, and documents of which no text is left."""
    cleaned = drop_repeated_lines(docs, keep=COLUMNS).filter("n_dropped = 0 or trim(text) <> ''")
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs).select(COLUMNS)


def weigh_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents of small sources until the sources meet their target weights.

    The rows are written in the order of the mixture, so any stretch of the files has it.
    """
    return mix_sources(docs).orderBy("mix_order").select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces with their sequence and their place in it."""
    return pack_documents(docs, keep_ids=True)


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_shared_lines),
    ("near_duplicates", drop_copies),
    ("mixture", weigh_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over the documents of a data folder, each written as Parquet and read again."""
    docs, folder = read_table(spark, data_dir, "documents"), shared_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
