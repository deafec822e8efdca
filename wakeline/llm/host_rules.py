"""Document quality rules and host-level filtering based on document failure rates.

The observed failure rate is unreliable for hosts with few documents. Rates are therefore shrunk
towards a beta prior fitted to all hosts (empirical Bayes), and hosts are filtered on the result.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.documents import doc_key_columns, let, text, words
from wakeline.operators.skew import lookup_join
from wakeline.workspace import materialize

# Minimum and maximum prior strength, in document pseudo-counts. The upper bound lets a large host's
# own data outweigh the prior even when all other hosts have similar rates.
_PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds and the maximum failure rate allowed for a host."""

    min_words: int = 50
    max_repeated_word_share: float = 0.5
    max_symbols_per_word: float = 0.1
    max_duplicate_line_share: float = 0.5
    max_host_failure_rate: float = 0.5

    def failures(self) -> Column:
        """Return the names of the rules a document violates, based on its metric columns."""
        n_words = F.col("n_words")
        n_lines = F.col("n_lines")
        violations = {
            "too_short": n_words < self.min_words,
            "repeated_words": F.col("n_repeat_words")
            > self.max_repeated_word_share * n_words,
            "symbols": F.col("n_symbols") > self.max_symbols_per_word * n_words,
            "duplicate_lines": F.col("n_dup_lines")
            > self.max_duplicate_line_share * n_lines,
        }
        return F.array_compact(
            F.array(*(F.when(cond, name) for name, cond in violations.items()))
        )


class BetaPrior(NamedTuple):
    """A beta prior on failure rates, expressed as pseudo-counts of failed and passed documents."""

    failed: float
    passed: float

    def shrink(self, failed: Column, total: Column) -> Column:
        """Return the posterior mean failure rate."""
        return (failed + self.failed) / (total + self.failed + self.passed)


class QualityResult(NamedTuple):
    """``documents`` has the quality metrics, ``failures``, ``host``, ``host_rate``, ``host_kept``
    and ``kept``. ``hosts`` has ``host``, ``n_docs``, ``n_failed``, ``host_rate`` and ``host_kept``.
    """

    documents: DataFrame
    hosts: DataFrame
    prior: BetaPrior


def judge(
    docs: DataFrame, origin_col: str = "source", rules: QualityRules = QualityRules()
) -> QualityResult:
    """Mark documents as kept if they pass all rules and their host's failure rate is acceptable.

    ``origin_col`` names a column of URLs or bare host names. Documents with a null origin have no
    host, so only the document-level rules apply. Null or empty text has no words and fails as too
    short. Duplicate rows are counted separately, and a rate equal to its threshold passes.
    """
    metrics_df = materialize(
        docs.select(
            *doc_key_columns(),
            extract_host(F.col(origin_col)).alias("host"),
            F.inline(_compute_quality_metrics()),
        )
    ).withColumn("failures", rules.failures())
    host_counts = materialize(
        metrics_df.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(
            F.count("*").alias("n_docs"),
            F.count_if(F.size("failures") > 0).alias("n_failed"),
        )
    )
    prior = fit_prior(host_counts)
    smoothed_rate = prior.shrink(F.col("n_failed"), F.col("n_docs"))
    hosts = host_counts.withColumns(
        {
            "host_rate": smoothed_rate,
            "host_kept": smoothed_rate <= rules.max_host_failure_rate,
        }
    )

    # Wrap the join key in a struct so that null is a regular key and is salted when it is skewed.
    join_key = F.struct("host").alias("key")
    host_lookup = hosts.select(join_key, "host_rate", "host_kept")
    documents = (
        lookup_join(metrics_df.select("*", join_key), host_lookup, ["key"], "left")
        .drop("key")
        .fillna({"host_kept": True})
        .withColumn("kept", F.col("host_kept") & (F.size("failures") == 0))
    )
    return QualityResult(documents, hosts, prior)


def extract_host(origin: Column) -> Column:
    """Extract the lowercase host from a URL or bare host name, stripping any ``www.`` prefix."""
    pattern = (
        r"^(?:[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)(?s:.*)|www\.)"
    )
    return F.regexp_replace(F.lower(origin.cast("string")), pattern, "$1")


def fit_prior(host_counts: DataFrame) -> BetaPrior:
    """Fit a beta-binomial to ``n_failed`` out of ``n_docs`` using the method of moments.

    Hosts are weighted equally so that a very large host cannot dominate the prior. The variance
    expected from sampling noise is subtracted first.
    """
    rate = F.col("n_failed") / F.col("n_docs")
    mean, variance, noise = host_counts.agg(
        F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("n_docs"))
    ).first()
    min_strength, max_strength = _PRIOR_STRENGTH_BOUNDS
    if variance is None:
        return BetaPrior(min_strength / 2, min_strength / 2)
    if 0 < mean < 1 and noise < 1:
        correlation = (variance / (mean * (1 - mean)) - noise) / (1 - noise)
        strength = 1 / correlation - 1 if correlation > 0 else max_strength
    else:
        strength = min_strength
    strength = min(max(strength, min_strength), max_strength)
    return BetaPrior(mean * strength, (1 - mean) * strength)


def _compute_quality_metrics() -> Column:
    """Return the metrics as a single-struct array so Spark does not re-split the text for each."""

    def build_metrics(tokens: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.array_join(tokens, "")),
            "n_symbols": F.regexp_count(text(), F.lit("[#*$%&|<>]")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(tokens) > 3, _count_repeated_words(tokens)
            ).otherwise(0),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    non_blank_lines = F.filter(F.split(text(), "\n"), lambda line: line.rlike(r"\S"))
    return F.zip_with(F.array(words(text())), F.array(non_blank_lines), build_metrics)


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by trigrams that occur more than once.

    Sorting trigrams by their 64-bit hashes makes duplicates adjacent, so a text of n words takes
    O(n log n) time and needs no shuffle.
    """

    def hash_trigram(start: Column) -> Column:
        digest = F.xxhash64(tokens[start], tokens[start + 1], tokens[start + 2])
        return F.struct(digest.alias("digest"), start.alias("start"))

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, index: Column) -> Column:
            before = F.get(sorted_trigrams, index - 1)
            after = F.get(sorted_trigrams, index + 1)
            return (trigram.digest == before.digest) | (trigram.digest == after.digest)

        duplicates = F.filter(sorted_trigrams, is_duplicate)
        positions = F.transform(duplicates, lambda t: F.sequence(t.start, t.start + 2))
        return F.size(F.array_distinct(F.flatten(positions)))

    trigrams = F.transform(F.sequence(F.lit(0), F.size(tokens) - 3), hash_trigram)
    return let(F.sort_array(trigrams), count_covered_words)
