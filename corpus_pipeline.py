"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir), works on all documents that the stage before
it kept, and returns a DataFrame; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm.language import fit_languages, identify_languages
from gavel.llm.line_dedup import drop_repeated_lines
from gavel.llm.mixing import sample_to_targets
from gavel.llm.near_dedup import near_duplicate_groups
from gavel.llm.packing import pack_documents
from gavel.llm.queries import BYTE_VOCABULARY, MIX_KEEP, MIX_POWERS
from gavel.llm.tokens import share_tokenizer
from gavel.session import new_run_dir

# Long texts less like every known language than this are rejected; texts with so few different trigrams never are.
MIN_SCORE = 0.35
UNSURE_TRIGRAMS = 20


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a letter, and those unlike every language that labelled documents have.

    The fewer different letter trigrams a text has, the lower clean text scores too, so the
    least score rises with them from 0 at ``UNSURE_TRIGRAMS`` towards ``MIN_SCORE``. Without
    a labelled text to learn from, all documents with letters stay.
    """
    model = fit_languages(docs)
    found = identify_languages(docs, model, keep=tuple(docs.columns)).where("_n_trigrams > 0")
    if model.prototypes.any():
        least = MIN_SCORE * (F.col("_n_trigrams") - UNSURE_TRIGRAMS) / (F.col("_n_trigrams") + 4 * UNSURE_TRIGRAMS)
        found = found.where(F.col("_score") >= least)
    return found.select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take lines that many documents repeat out of all but one; documents left without text go."""
    kept = drop_repeated_lines(docs, new_run_dir(spark, "shared_lines", tables_dir))
    kept = kept.where((F.col("_n_dropped") == 0) | (F.trim("text") != ""))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    groups = near_duplicate_groups(docs, new_run_dir(spark, "near_copies", tables_dir))
    return docs.join(groups.where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sample documents so that no source, language or topic drowns the others."""
    return sample_to_targets(docs, MIX_POWERS, keep=MIX_KEEP).where("_sampled").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Lay the documents out in training sequences."""
    return pack_documents(docs, share_tokenizer(spark, BYTE_VOCABULARY), end_id=0)


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_shared_lines),
    ("near_duplicates", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written as Parquet and read again."""
    folder = new_run_dir(spark, "corpus_pipeline", tables_dir)
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
