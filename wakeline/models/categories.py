"""Classify products into categories using the words in their names.

Each word votes for the labels it co-occurred with in training. The vote weight is the square of the
label's share of the names containing that word, smoothed to downweight rare words. A word specific
to one category ("trowel") therefore outweighs several generic ones ("compact"). The model is a
DataFrame of votes, so neither the vocabulary nor the label set has to fit on one machine.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.operators.skew import skew_join

# Smoothing pseudocount added to each word's total frequency.
_DAMPING = 2
# Votes are stored as integer millionths so that their sums do not depend on row order.
_VOTE_SCALE = 1_000_000


def normalize_label(category_col: str) -> Column:
    """Trim and lowercase a category, returning null if the result is empty."""
    return F.expr(f"nullif(lower(trim({category_col})), '')")


def _explode_distinct_words(name_col: str) -> Column:
    # Uppercasing first normalizes spellings such as the German sharp s and "SS". Spark would
    # optimize that away if the two conversions were directly nested.
    tokens = F.split(
        F.lower(F.regexp_replace(F.upper(name_col), r"[\s\p{Z},;]+", " ")), " "
    )
    return F.explode(F.array_distinct(F.array_remove(tokens, ""))).alias("word")


@dataclass(frozen=True)
class CategoryModel:
    """A weighted voting classifier for product names.

    Attributes:
        votes: Vote weights, with columns ``word``, ``label`` and ``vote``.
        fallback: The most frequent label, used for names with no known words.
    """

    votes: DataFrame
    fallback: str | None

    @classmethod
    def fit(cls, examples: DataFrame) -> CategoryModel:
        """Fit the model on rows with ``name`` and ``label`` columns."""
        counts = (
            examples.select(_explode_distinct_words("name"), "label")
            .groupBy("word", "label")
            .count()
        )
        # This window is safe from skew: after aggregation, each word has at most one row per label.
        share = F.col("count") / (
            F.sum("count").over(Window.partitionBy("word")) + _DAMPING
        )
        votes = counts.select(
            "word", "label", F.ceil(_VOTE_SCALE * share * share).alias("vote")
        )
        most_frequent = (
            examples.groupBy("label").count().orderBy(F.desc("count"), "label").first()
        )
        return cls(votes, most_frequent["label"] if most_frequent else None)

    def predict(self, products: DataFrame, key: str) -> DataFrame:
        """Add ``predicted`` to a materialized DataFrame with a unique ``key`` and a ``name``."""
        word_votes = skew_join(
            products.select(key, _explode_distinct_words("name")),
            self.votes,
            ["word"],
            "inner",
        )
        predictions = (
            word_votes.groupBy(key, "label")
            .agg(F.sum("vote").alias("votes"))
            .groupBy(key)
            .agg(F.expr("min_by(label, struct(-votes, label)) AS predicted"))
        )
        return products.join(predictions, key, "left").withColumn(
            "predicted", F.coalesce("predicted", F.lit(self.fallback))
        )
