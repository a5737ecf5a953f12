"""Topics learnt from the texts themselves.

The texts give marker words: frequent ones that many texts lack. Texts with similar
markers form the topics, found by k-means. Both steps read every whole text; texts with
the same markers are one weighted point, so k-means has at most 2 to the power of
``N_MARKERS`` points however many texts there are. The markers and the centres are a few
hundred numbers, so any text gets its topic from expressions inside the plan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

N_TOPICS = 6
N_MARKERS = 16
# Longer texts are split into words in pieces of about this many characters.
PIECE = 1 << 16
# A marker stands in at most this share of the texts.
MOST_TEXTS = 0.5


@dataclass
class Topics:
    """Marker words and, for every topic, the share of its texts that have each of them."""

    markers: list[str]
    centres: list[list[float]]

    def flags(self, text: str = "text") -> Column:
        """For every marker, 1 if a word of the text ends with it before a space.

        One search a marker, without a copy of the text.
        """
        found = (F.contains(F.col(text), F.lit(m + " ")) for m in self.markers)
        return F.array(*(F.coalesce(f, F.lit(False)).cast("double") for f in found)).cast("array<double>")

    def nearest(self, text: str = "text") -> Column:
        """The number of the topic whose centre is nearest to a text's flags, the smallest among equals."""
        if not self.centres:
            return F.lit(0)

        def best(flags: Column) -> Column:
            # The square of the flags themselves is the same for all centres.
            near = []
            for k, centre in enumerate(self.centres):
                products = F.zip_with(flags, F.array(*map(F.lit, centre)), lambda x, y: x * y)
                score = F.aggregate(products, F.lit(0.0), lambda s, v: s + v) - F.lit(sum(v * v for v in centre) / 2)
                near.append(F.struct(score.alias("score"), F.lit(-k).alias("topic")))
            return -F.array_max(F.array(*near))["topic"]

        # As the one element of an array the flags are worked out once, not for every centre.
        return F.get(F.transform(F.array(self.flags(text)), best), F.lit(0))


def distinct_words(text: str = "text") -> Column:
    """The different words of a text, split at spaces. A long text is taken in pieces, cut after a space."""
    whole = F.col(text)
    pieces = F.regexp_extract_all(whole, F.lit(f"(?s).{{1,{PIECE}}}+[^ ]*+"), 0)
    collected = F.aggregate(
        pieces, F.array().cast("array<string>"), lambda words, piece: F.array_union(words, F.split(piece, " "))
    )
    return F.when(F.octet_length(whole) <= PIECE, F.array_distinct(F.split(whole, " "))).otherwise(collected)


def learn_topics(docs: DataFrame, n_topics: int = N_TOPICS, seed: int = 1) -> Topics:
    """Fit topics to ``text``. Without a word that some texts have and others lack there is one topic, 0."""
    n = docs.where(F.col("text").isNotNull()).count()
    words = docs.select(F.explode(distinct_words()).alias("word"))
    frequent = words.groupBy("word").count().where(F.col("word").rlike(r"^\p{Ll}+$"))
    frequent = frequent.where(F.col("count") <= MOST_TEXTS * n).orderBy(F.desc("count"), "word")
    markers = [r["word"] for r in frequent.limit(N_MARKERS).collect()]
    if not markers:
        return Topics([], [])
    flags = docs.where(F.col("text").isNotNull()).select(Topics(markers, []).flags().alias("flags"))
    points = flags.groupBy("flags").agg(F.count("*").cast("double").alias("texts")).orderBy("flags")
    points = points.select(array_to_vector("flags").alias("features"), "texts").coalesce(1).cache()
    model = KMeans(k=n_topics, seed=seed, maxIter=10, weightCol="texts").fit(points)
    points.unpersist()
    return Topics(markers, [c.tolist() for c in model.clusterCenters()])
