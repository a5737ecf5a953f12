"""Title words: tokens, occurrence counts and the frequency-band lexicon.

The lexicon keeps words whose total number of occurrences lies between
``tf_min * N`` and ``tf_max * N`` (both ends included, in double precision),
where N is the number of cleaned listings. Occurrences are compared with a
number of listings, so a word repeated inside long titles can pass the band
while appearing in few listings; that is the intended rule, not document
frequency.

Size bound: the kept words together have at least ``|lexicon| * tf_min * N``
occurrences, which cannot exceed all tokens, so the lexicon has at most
``mean tokens per title / tf_min`` words whatever N is. That bound is what
allows titles to be matched against the lexicon as one array
(:func:`lexicon_words`); :func:`collect_lexicon` refuses more than ``max_terms``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavel.functions.text import title_tokens
from gavel.operators.ordering import rank_within

DEFAULT_MAX_TERMS = 20_000
# Words that approximate counts follow at once; counts are high by at most 7e-6 of all words.
TRACKED_WORDS = 350_000
# Groups of tasks whose sketches are merged before the last step.
SKETCH_GROUPS = 100


class LexiconTooLarge(ValueError):
    """The frequency band admits more words than a feature vector should hold."""


def tokenize_titles(clean: DataFrame) -> DataFrame:
    """One row per word of each normalised title: page_id, pos, token_index, token."""
    return clean.select(
        "page_id", "pos", F.posexplode(title_tokens("ad_title")).alias("token_index", "token")
    ).withColumn("token_index", F.col("token_index").cast("int"))


def term_counts(clean: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Total occurrences of each word (a word written twice in a title adds two)."""
    tokens = clean.select(*within, F.explode(title_tokens("ad_title")).alias("term"))
    return tokens.groupBy(*within, "term").agg(F.count(F.lit(1)).alias("term_count"))


def in_band(count_col, n_col, tf_min: float, tf_max: float):
    """tf_min * N <= count <= tf_max * N, with the bounds in double precision."""
    n = F.col(n_col).cast("double") if isinstance(n_col, str) else n_col.cast("double")
    c = F.col(count_col) if isinstance(count_col, str) else count_col
    return (c >= F.lit(float(tf_min)) * n) & (c <= F.lit(float(tf_max)) * n)


def select_lexicon(clean: DataFrame, tf_min: float = 0.01, tf_max: float = 0.9) -> DataFrame:
    """The lexicon: term_index, term, term_count, numbered by count desc, term asc.

    N enters as a scalar subquery, so counting listings and counting words run
    in one query that shares the cleaning shuffle.
    """
    n_rows = clean.select(F.count(F.lit(1)).cast("double")).scalar()
    return _numbered(term_counts(clean).where(in_band("term_count", n_rows, tf_min, tf_max)))


def _numbered(kept: DataFrame) -> DataFrame:
    """The kept words with their term_index. No task holds all of them: a band from 0 keeps every word."""
    ranked = rank_within(kept, [], [F.desc("term_count"), F.asc("term")], rank_col="term_index")
    return ranked.select(F.col("term_index").cast("int"), "term", "term_count")


def lexicon_words(lexicon: DataFrame) -> Column:
    """The lexicon's words in term_index order, as an array for expressions over other tables."""
    return F.array(*map(F.lit, collect_lexicon(lexicon))).cast("array<string>")


def collect_lexicon(lexicon: DataFrame, max_terms: int = DEFAULT_MAX_TERMS) -> list[str]:
    """The lexicon's words in term_index order, refusing more than ``max_terms``."""
    rows = lexicon.select("term_index", "term").orderBy("term_index").limit(max_terms + 1).collect()
    if len(rows) > max_terms:
        raise LexiconTooLarge(
            f"the frequency band keeps more than {max_terms} words; raise tf_min or max_terms"
        )
    return [r["term"] for r in rows]


def lexicon_band_sweep(
    clean: DataFrame,
    tf_mins: Sequence[float] = (0.01, 0.02, 0.04, 0.08),
    tf_maxs: Sequence[float] = (0.5, 0.8, 0.9),
) -> DataFrame:
    """Lexicon size for every (tf_min, tf_max) pair, in one pass over the word counts."""
    n_rows = clean.select(F.count(F.lit(1)).cast("double")).scalar()
    counts = term_counts(clean)
    pairs = [(lo, hi) for lo in tf_mins for hi in tf_maxs]
    sizes = counts.agg(
        *[F.count_if(in_band("term_count", n_rows, lo, hi)).alias(f"b{i}") for i, (lo, hi) in enumerate(pairs)]
    )
    stacked = ", ".join(f"{float(lo)!r}D, {float(hi)!r}D, b{i}" for i, (lo, hi) in enumerate(pairs))
    return sizes.selectExpr(f"stack({len(pairs)}, {stacked}) as (tf_min, tf_max, n_terms)").select(
        "tf_min", "tf_max", F.col("n_terms").cast("int")
    )


def lexicon_per_group(
    clean: DataFrame, group: str = "search_term", tf_min: float = 0.04, tf_max: float = 0.8
) -> DataFrame:
    """A separate lexicon for every value of ``group`` (listings cleaned within it).

    Each group's kept words are bounded as above, so numbering them with a
    window partitioned by the group never holds more than one small lexicon.
    """
    sizes = clean.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    counts = term_counts(clean, within=[group]).join(sizes, group)
    kept = counts.where(in_band("term_count", "_n", tf_min, tf_max))
    order = Window.partitionBy(group).orderBy(F.desc("term_count"), F.asc("term"))
    return kept.select(
        group, (F.row_number().over(order) - 1).cast("int").alias("term_index"), "term", "term_count"
    )


# ---------------------------------------------------------------- approximate counts


def approx_term_counts(clean: DataFrame, min_share: float = 1e-3) -> DataFrame:
    """Counts of the words that make up at least ``min_share`` of all words, from a sketch.

    Every task keeps one frequent-items sketch of bounded size and only sketches are
    merged, so the long tail of rare words never crosses the network. They are merged in
    two steps, first within ``SKETCH_GROUPS`` groups of tasks, so that the last task
    receives no more sketches than there are groups. A count is high by
    at most 7e-6 of all words, and exact while there are fewer than ``TRACKED_WORDS``
    different ones.
    """
    titles = clean.select("ad_title", (F.spark_partition_id() % SKETCH_GROUPS).alias("tasks"))
    tokens = titles.select("tasks", F.explode(title_tokens("ad_title")).alias("term"))
    sketches = tokens.groupBy("tasks").agg(
        F.expr(f"approx_top_k_accumulate(term, {TRACKED_WORDS})").alias("sketch"), F.count("*").alias("n_tokens")
    )
    # Grouped by a constant, since Spark cannot combine the sketch of a task without rows.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {TRACKED_WORDS})").alias("sketch"), F.sum("n_tokens").alias("n_tokens")
    )
    words = merged.select("n_tokens", F.inline(F.expr(f"approx_top_k_estimate(sketch, {TRACKED_WORDS})")))
    return words.where(F.col("count") >= F.lit(min_share) * F.col("n_tokens")).select(
        F.col("item").alias("term"), F.col("count").alias("term_count")
    )


def approx_lexicon(clean: DataFrame, tf_min: float = 0.04, tf_max: float = 0.8) -> DataFrame:
    """The band lexicon from approximate word counts.

    With about ten words per title their error is well below N / 200, so only words
    within that distance of a band edge can be decided differently from the exact lexicon.
    """
    n_rows = clean.select(F.count(F.lit(1)).cast("double")).scalar()
    counts = approx_term_counts(clean, min_share=0.0)
    return _numbered(counts.where(in_band("term_count", n_rows, tf_min, tf_max)))
