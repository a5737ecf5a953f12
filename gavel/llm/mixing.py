"""Sampling documents so that sources, languages and topics reach target shares of the tokens.

Iterative proportional fitting scales the token weight of every (source, language,
topic) cell until each margin has its target shares. A cell's documents are kept with a
probability in proportion to the ratio of its fitted weight to its own share of the
corpus. The factor is set by the share of all tokens that is to stay, so neither the size
of the corpus nor a tiny source changes how much is kept; cells too scarce to reach their
target at that factor keep all their documents, and the others make up for them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.llm.topics import Topics, learn_topics
from gavel.session import ensure_checkpoint_dir

# Bytes of UTF-8 text behind one token, on average.
BYTES_PER_TOKEN = 4
# Sweeps over all margins between two looks at how far they are off.
SWEEPS = 4
# Cells joined to documents by broadcast up to this many, a few MB.
BROADCAST_CELLS = 50_000


def with_topic_and_tokens(docs: DataFrame, topics: Topics) -> DataFrame:
    """Add ``_topic`` and ``_tokens``, an estimate from the text's bytes that is at least 1."""
    tokens = F.ceil((F.octet_length(F.coalesce("text", F.lit(""))) + 1) / BYTES_PER_TOKEN)
    return docs.withColumns({"_topic": topics.nearest(), "_tokens": tokens.cast("long")})


def _with_shares(cells: DataFrame, margin: str, power: float, table: DataFrame | None) -> DataFrame:
    """Add ``_share_<margin>``, the target share of each cell's value; they add up to 1 over the values."""
    here, everything = Window.partitionBy(margin), Window.partitionBy(F.lit(0))
    if table is None:
        share = F.pow(F.sum("tokens").over(here), F.lit(power))
    else:
        wanted = table.select(F.col("value").alias("_value"), F.col("share").alias("_wanted"))
        cells = cells.join(F.broadcast(wanted), F.col(margin).eqNullSafe(F.col("_value")), "left").coalesce(1)
        share = F.coalesce("_wanted", F.min("_wanted").over(everything), F.lit(1.0))
    cells = cells.withColumns({"_raw": share, "_cells": F.count("*").over(here)}).drop("_value", "_wanted")
    total = F.sum(F.col("_raw") / F.col("_cells")).over(everything)
    return cells.withColumn(f"_share_{margin}", F.col("_raw") / total).drop("_raw", "_cells")


def rake(
    cells: DataFrame,
    powers: Mapping[str, float],
    targets: Mapping[str, DataFrame] | None = None,
    tolerance: float = 0.001,
    max_looks: int = 20,
) -> DataFrame:
    """Fit the ``tokens`` of the cells to target shares; returns the cells with ``weight`` (adds up to 1).

    ``powers`` and ``targets`` are those of :func:`sample_to_targets`. A value that an
    explicit table leaves out gets the least share in it. Stops when every margin is
    within ``tolerance`` of its targets, or after ``max_looks`` times ``SWEEPS`` sweeps,
    as targets may contradict each other. The cells are already summed up, one row per
    combination of values however large the corpus, so they are fitted in one partition.
    """
    ensure_checkpoint_dir(cells.sparkSession)
    targets = targets or {}
    margins = [*powers, *(m for m in targets if m not in powers)]
    everything = Window.partitionBy(F.lit(0))
    fitted = cells.coalesce(1).withColumn("weight", F.col("tokens") / F.sum("tokens").over(everything))
    for margin in margins:
        fitted = _with_shares(fitted, margin, powers.get(margin, 1.0), targets.get(margin))
    for _ in range(max_looks):
        for _ in range(SWEEPS):
            for margin in margins:
                now = F.sum("weight").over(Window.partitionBy(margin))
                fitted = fitted.withColumn("weight", F.col("weight") * F.col(f"_share_{margin}") / now)
        fitted = fitted.checkpoint()
        off = [F.abs(F.sum("weight").over(Window.partitionBy(m)) / F.col(f"_share_{m}") - 1) for m in margins]
        worst = fitted.select(F.greatest(*off, F.lit(0.0)).alias("off")).agg(F.max("off")).first()[0]
        if worst is None or worst <= tolerance:
            break
    return fitted.drop(*(f"_share_{m}" for m in margins))


def _with_probability(cells: DataFrame, keep: float | None) -> DataFrame:
    """Add ``_probability`` to fitted cells; see ``keep`` of :func:`sample_to_targets`."""
    everything = Window.partitionBy(F.lit(0))
    cells = cells.withColumn("_ratio", F.col("weight") / F.col("tokens"))
    if keep is None:
        return cells.withColumn("_probability", F.col("_ratio") / F.max("_ratio").over(everything))
    # If the scarcest cells up to some place keep all, the rest needs this factor; it is largest at the right place.
    scarcest_first = everything.orderBy(F.desc("_ratio"))
    before = F.sum("tokens").over(scarcest_first.rowsBetween(Window.unboundedPreceding, -1))
    rest = F.sum("weight").over(scarcest_first.rowsBetween(0, Window.unboundedFollowing))
    wanted = keep * F.sum("tokens").over(everything) - F.coalesce(before, F.lit(0))
    cells = cells.withColumn("_factor", wanted / rest)
    factor = F.max("_factor").over(everything)
    return cells.withColumn("_probability", F.least(F.lit(1.0), F.col("_ratio") * factor))


def sample_to_targets(
    docs: DataFrame,
    powers: Mapping[str, float],
    targets: Mapping[str, DataFrame] | None = None,
    seed: int = 0,
    id_col: str = "doc_id",
    keep: float | None = None,
) -> DataFrame:
    """The rows of ``docs`` with ``_topic``, ``_tokens``, ``_probability`` and ``_sampled``.

    ``_topic`` numbers topics learnt from the texts; it is 0 where no margin asks for them.

    ``powers`` names the margins (``source``, ``lang``, ``_topic``) whose targets are
    their present token shares to that power: 1 keeps them, 0 makes them equal.
    ``targets`` gives explicit small tables of value and share instead. ``keep`` is the
    expected share of all tokens in the sample; cells with too few tokens for their
    target then keep all. Without it the targets are met exactly, with as many tokens as
    the scarcest cell allows, however few. A null source or
    language is a value of its own. The draw is a hash of the id and the text, so a
    retried task repeats it, and equal rows share their fate. An empty table stays empty.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    margins = [*powers, *(m for m in targets or {} if m not in powers)]
    marked = with_topic_and_tokens(docs, learn_topics(docs) if "_topic" in margins else Topics([], []))
    cells = marked.groupBy(*margins).agg(F.sum("_tokens").alias("tokens")).checkpoint()
    chances = _with_probability(rake(cells, powers, targets), keep)
    chances = chances.select(*(F.col(m).alias(f"_cell_{m}") for m in margins), "_probability")
    if cells.count() <= BROADCAST_CELLS:
        chances = F.broadcast(chances)
    same_cell = F.lit(True)
    for m in margins:
        same_cell = same_cell & F.col(m).eqNullSafe(F.col(f"_cell_{m}"))
    draw = F.pmod(F.xxhash64(F.lit(seed), id_col, "text"), F.lit(1 << 30)) / F.lit(1 << 30)
    drawn = marked.join(chances, same_cell).drop(*(f"_cell_{m}" for m in margins))
    return drawn.withColumn("_sampled", draw < F.col("_probability"))
