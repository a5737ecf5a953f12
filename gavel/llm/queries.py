"""The document operators over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame.

Tables: ``documents`` (doc_id, text, lang, source, n_chars), ``embeddings`` (vec_id,
embedding), ``pages`` (page_id, url, html) and ``benchmark`` (item_id, text). Tokenizer files are looked up in the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm.decontamination import find_benchmark_passages
from gavel.llm.exact_dedup import exact_duplicate_groups
from gavel.llm.language import fit_languages, held_out, identify_languages
from gavel.llm.line_dedup import drop_repeated_lines
from gavel.llm.mixing import sample_to_targets
from gavel.llm.near_dedup import near_duplicate_groups
from gavel.llm.packing import pack_documents
from gavel.llm.repetitions import collapse_repetitions
from gavel.llm.resampling import sample_like_target
from gavel.llm.token_counts import count_tokens
from gavel.llm.token_files import token_file_index, write_token_files
from gavel.llm.tokens import share_tokenizer
from gavel.llm.url_rules import judge_urls
from gavel.llm.vector_search import top_matches
from gavel.session import new_run_dir

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
# Exponents on the present token shares of each margin: large sources and languages shrink a little.
MIX_POWERS = {"source": 0.8, "lang": 0.8, "_topic": 1.0}
# Share of all tokens that a mixed sample holds, whatever the size and the sources of the corpus.
MIX_KEEP = 0.7
HOST_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def mixture_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's cell, estimated tokens, sampling probability and whether it is drawn."""
    drawn = sample_to_targets(_table(spark, tables_dir, "documents"), MIX_POWERS, keep=MIX_KEEP)
    return drawn.select(
        "doc_id",
        "source",
        "lang",
        F.col("_topic").alias("topic"),
        F.col("_tokens").alias("tokens"),
        F.col("_probability").alias("probability"),
        F.col("_sampled").alias("sampled"),
    )


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents into packed token-id files and read every document's place back."""
    path = new_run_dir(spark, "token_files", tables_dir)
    vocabulary = share_tokenizer(spark, BYTE_VOCABULARY)
    write_token_files(_table(spark, tables_dir, "documents"), path, vocabulary, end_id=2)
    return token_file_index(spark, path)


def line_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document once lines that many documents share are dropped."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = drop_repeated_lines(docs, new_run_dir(spark, "line_duplicates", tables_dir))
    return kept.select(
        "doc_id",
        F.col("_n_lines").alias("n_lines"),
        F.col("_n_dropped").alias("n_dropped"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of equal documents stays."""
    docs = _table(spark, tables_dir, "documents")
    return exact_duplicate_groups(docs, new_run_dir(spark, "exact_duplicates", tables_dir))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    docs = _table(spark, tables_dir, "documents")
    return near_duplicate_groups(docs, new_run_dir(spark, "near_duplicates", tables_dir))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of each document, by a model that has not seen the held-out quarter."""
    docs = _table(spark, tables_dir, "documents")
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    found = identify_languages(docs, model, keep=("doc_id",))
    return found.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("_lang_pred").alias("lang_pred"),
        F.col("_score").alias("score"),
    )


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds 2,048 tokens."""
    return count_tokens(_table(spark, tables_dir, "documents"), share_tokenizer(spark, WORD_VOCABULARY), limit=2048)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 1,024 tokens."""
    vocabulary = share_tokenizer(spark, BYTE_VOCABULARY)
    return pack_documents(_table(spark, tables_dir, "documents"), vocabulary, end_id=0)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    vectors = _table(spark, tables_dir, "embeddings")
    found = top_matches(vectors, F.col("vec_id") % 100 == 0)
    return found.select("query_id", "rank", "vec_id", "score")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    rules = spark.createDataFrame(HOST_RULES, "host string, path string, verdict string")
    return judge_urls(_table(spark, tables_dir, "pages"), rules)


def target_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words are like those of the benchmark items."""
    docs, target = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    return sample_like_target(docs, target, new_run_dir(spark, "target_sample", tables_dir))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    found = find_benchmark_passages(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("_spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return found.select(
        "doc_id",
        F.col("_n_words").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size("_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("_items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("_spans") > 0).alias("contaminated"),
    )


def repetition_report(docs: DataFrame) -> DataFrame:
    """Each document's runs: how many, the one with most repeats, and digests of all runs and of the text without them."""
    found = collapse_repetitions(docs)
    # The most repeats first: lengths and periods are compared by cross products, so exactly.
    most = F.aggregate(
        "_runs",
        F.get("_runs", F.lit(0)),
        lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best),
    )
    line = lambda run: F.concat_ws(",", run["start"], run["length"], run["period"])
    runs = F.array_join(F.transform("_runs", lambda run: F.concat(line(run), F.lit("\n"))), "")
    return found.withColumn("_most", most).select(
        "doc_id",
        F.size("_runs").cast("long").alias("n_runs"),
        "_most.start",
        "_most.length",
        "_most.period",
        F.expr("_most.length * 1000 div _most.period").alias("exponent_milli"),
        F.sha2(runs.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("_collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
