"""Perplexity scoring with an interpolated modified Kneser-Ney model trained on the corpus.

The model retains every training n-gram, with no pruning or sampling. Text is split on ASCII
whitespace, A to Z are lowercased, and one end-of-sequence (EOS) token is appended to each text.

See Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling", 1998.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline import files
from wakeline.llm import arrays, ngram_counts, task_files
from wakeline.llm.hash_arrays import MemoryMappedHashTable, write_shard
from wakeline.llm.ngram_counts import COUNT_FIELDS, NgramBatch, get_table_dir
from wakeline.llm.prefix_sums import with_prefix_sums
from wakeline.session import configured
from wakeline.workspace import materialize, row_count, scratch_scope

# Token id used to pad the start of a text. Word ids start at 1, in descending order of frequency.
_START_ID = 0
# Sentinel hash for the EOS token.
_END_HASH = 0
# Fallback discounts for an order with too few n-grams to estimate them.
_DEFAULT_DISCOUNTS = [0.5, 1.0, 1.5]
# Each shuffle in fit() is read by one job, so its files can be deleted without waiting for GC.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Returns the local path from which a task can memory-map the model files.
type _Locate = Callable[[], str]


@dataclass(frozen=True)
class NgramModel:
    """The storage location and global statistics of a persisted n-gram model.

    Attributes:
        name: Unique suffix that prevents subdirectory collisions between models on an executor.
        tokens: The number of training tokens.
        words: The vocabulary size.
        discounts: Per order, the discounts for counts of one, two, and three or more.
        root: The ``total``, ``once``, ``twice`` and ``more`` statistics of the empty context.
    """

    folder: str
    name: str
    order: int
    tokens: int
    words: int
    shards: int
    word_shards: int
    discounts: list[list[float]]
    root: list[int]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> NgramModel:
        metadata = json.loads(files.read_text(spark, f"{folder}/model.json"))
        return cls(**metadata | {"folder": files.uri(spark, folder)})

    def score(self, docs: DataFrame) -> DataFrame:
        """Score the full text of each document in one pass, without a shuffle.

        Returns ``n_tokens``, the in-vocabulary count ``n_known``, the log10 probability ``score``,
        ``perplexity``, and the add-one baseline ``unigram_score``. Null or empty text is scored as
        a single EOS token. All out-of-vocabulary words map to one additional word.
        """
        get_vocab_dir = _distribute_model_files(
            docs.sparkSession, f"{self.folder}/words-{self.name}"
        )
        get_ngram_dir = _distribute_model_files(
            docs.sparkSession, f"{self.folder}/grams-{self.name}"
        )

        def score_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            vocabulary = _Vocabulary(get_vocab_dir(), self.word_shards, self.words)
            orders = range(1, self.order + 1)
            tables = [
                MemoryMappedHashTable(
                    get_table_dir(get_ngram_dir(), n), len(COUNT_FIELDS)
                )
                for n in orders
            ]
            for batch in arrays.split_batches(batches):
                ids, counts, offsets = vocabulary.encode(batch["text"])
                unigram_probs = (counts + 1) / (self.tokens + self.words + 1)
                ngram_probs = self._probabilities(
                    tables, *_pad_with_start_tokens(ids, offsets, self.order)
                )
                yield arrays.build_result_batch(
                    batch,
                    n_tokens=np.diff(offsets),
                    n_known=np.add.reduceat(counts > 0, offsets[:-1], dtype=np.int64),
                    unigram_score=np.add.reduceat(
                        np.log10(unigram_probs), offsets[:-1]
                    ),
                    score=np.add.reduceat(np.log10(ngram_probs), offsets[:-1]),
                )

        score_schema = "n_tokens long, n_known long, unigram_score double, score double"
        scored = arrays.encode_docs_utf8(docs).mapInArrow(
            score_batches, f"{arrays.DOC_KEY_SCHEMA}, {score_schema}"
        )
        return scored.withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))

    def _probabilities(
        self,
        tables: Sequence[MemoryMappedHashTable],
        padded_ids: np.ndarray,
        positions: np.ndarray,
    ) -> np.ndarray:
        """Compute token probabilities at ``positions``, interpolating from the lowest order up."""
        probability = np.full(len(positions), 1 / (self.words + 1))
        context_stats = np.array(self.root)[:, None]
        for n, (table, discounts) in enumerate(
            zip(tables, self.discounts, strict=True), start=1
        ):
            ngrams = arrays.sliding_windows(padded_ids, n)
            hashes = arrays.hash_rows(ngrams)
            stats = table.find(
                ngram_counts.assign_shards(ngrams, hashes, self.shards), hashes
            )
            count = stats[0, positions - n + 1]
            total = context_stats[0]
            discounted_count = count - np.array([0.0, *discounts])[np.minimum(count, 3)]
            backoff_mass = np.array(discounts) @ context_stats[1:]
            interpolated = (discounted_count + backoff_mass * probability) / np.maximum(
                total, 1
            )
            probability = np.where(total > 0, interpolated, probability)
            if n < self.order:
                context_stats = stats[1:].take(positions - n, axis=1)
        return probability


def fit(
    docs: DataFrame, folder: str, order: int = 3, shard_tokens: int = 1 << 20
) -> NgramModel:
    """Count all n-grams in ``docs`` up to ``order`` and save the model to a new ``folder``.

    Each task builds one shard at a time from about ``shard_tokens`` tokens, which bounds its memory
    use. Null or empty text contributes one EOS token, and duplicate rows are counted separately. A
    model trained on an empty corpus assigns probability 1 to every token.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    spark = docs.sparkSession
    texts = arrays.encode_docs_utf8(docs).select("text")
    uri = task_files.resolve_new_dir_uri(spark, folder)
    name = uuid4().hex
    vocab_uri = f"{uri}/words-{name}"
    ngram_uri = f"{uri}/grams-{name}"
    with configured(spark, _SHUFFLE_CLEANUP_CONF):
        with scratch_scope():
            num_tokens, vocab_size, num_vocab_shards = _write_vocabulary(
                texts, vocab_uri, shard_tokens
            )
        num_shards = math.ceil(num_tokens / shard_tokens) or 1
        get_vocab_dir = _distribute_model_files(spark, vocab_uri)

        def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            vocabulary = _Vocabulary(get_vocab_dir(), num_vocab_shards, vocab_size)
            for batch in arrays.split_batches(batches):
                ids, _, offsets = vocabulary.encode(batch["text"])
                padded_ids, positions = _pad_with_start_tokens(ids, offsets, order)
                ngrams = NgramBatch.occurring(
                    [padded_ids[positions - lag] for lag in reversed(range(order))]
                )
                yield ngram_counts.build_shard_packets(ngrams, num_shards)

        highest_order_packets = texts.mapInArrow(
            count_ngrams, ngram_counts.PACKET_SCHEMA
        )
        ngram_counts.write_ngram_counts(
            highest_order_packets, order, num_shards, ngram_uri
        )

    counts_of_counts = _compute_counts_of_counts(spark, ngram_uri, order, num_shards)
    total, once, twice, *more = counts_of_counts[0]
    discounts = [
        estimate_discounts(order_counts[1:5]) for order_counts in counts_of_counts
    ]
    root = [total, once, twice, sum(more)]
    model = NgramModel(
        uri,
        name,
        order,
        num_tokens,
        vocab_size,
        num_shards,
        num_vocab_shards,
        discounts,
        root,
    )
    files.publish_text(spark, f"{uri}/model.json", json.dumps(asdict(model)))
    return model


def estimate_discounts(counts_of_counts: Sequence[int]) -> list[float]:
    """Estimate one order's discounts from the numbers of n-grams with counts 1, 2, 3 and 4."""
    if not all(counts_of_counts):
        return _DEFAULT_DISCOUNTS
    scale = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
    discounts = [
        k - (k + 1) * scale * counts_of_counts[k] / counts_of_counts[k - 1]
        for k in (1, 2, 3)
    ]
    return discounts if min(discounts) > 0 else _DEFAULT_DISCOUNTS


class _Vocabulary:
    """Lookup table of word ids and training counts. Out-of-vocabulary words get id ``size + 1``."""

    def __init__(self, folder: str, num_shards: int, size: int) -> None:
        self._table = MemoryMappedHashTable(folder, width=2)
        self._shards = num_shards
        self._size = size

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's id and training count, and the token offsets of each text."""
        unique_hashes, indices, offsets = _tokenize(texts)
        ids, counts = self._table.find(
            unique_hashes % self._shards, unique_hashes.view(np.uint64)
        )
        return (
            np.where(counts > 0, ids, self._size + 1)[indices],
            counts[indices],
            offsets,
        )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the unique token hashes, each token's index into them, and each text's offsets."""
    hashes, offsets = arrays.hash_words(texts, arrays.WHITESPACE)
    encoded = pa.array(
        np.insert(hashes.view(np.int64), offsets[1:], _END_HASH)
    ).dictionary_encode()
    return (
        encoded.dictionary.to_numpy(),
        encoded.indices.to_numpy(),
        offsets + np.arange(len(offsets)),
    )


def _pad_with_start_tokens(
    ids: np.ndarray, offsets: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Prepend ``order - 1`` start tokens to each text. Return the ids and new token positions."""
    positions = np.arange(len(ids)) + (order - 1) * (
        arrays.offsets_to_segment_ids(offsets) + 1
    )
    padded_ids = np.full(positions[-1] + 1, _START_ID)
    padded_ids[positions] = ids
    return padded_ids, positions


def _write_vocabulary(
    texts: DataFrame, folder: str, shard_size: int
) -> tuple[int, int, int]:
    """Write the frequency-ranked vocabulary. Return the numbers of tokens, words and shards."""

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            unique_hashes, indices, _ = _tokenize(batch["text"])
            yield pa.record_batch({"word": unique_hashes, "n": np.bincount(indices)})

    def write_vocab_shard(shard: pa.Table) -> pa.Table:
        word, rank, n = (
            shard[name].drop_null().to_numpy() for name in ("word", "rank", "n")
        )
        write_shard(
            folder, shard["shard"][0].as_py(), word.view(np.uint64), [rank + 1, n]
        )
        return pa.table({"tokens": [n.sum()]})

    grouped_by_word = texts.mapInArrow(count_words, "word long, n long").groupBy("word")
    word_counts = materialize(grouped_by_word.agg(F.sum("n").alias("n")))
    num_shards = math.ceil(row_count(word_counts) / shard_size) or 1
    placeholders = texts.sparkSession.range(num_shards).select(
        F.col("id").alias("shard")
    )
    shard_totals = (
        with_prefix_sums(word_counts, {"rank": F.lit(1)}, [F.desc("n"), "word"])
        .withColumn("shard", F.pmod("word", num_shards))
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("shard")
        .applyInArrow(write_vocab_shard, "tokens long")
    )
    return (
        shard_totals.agg(F.sum("tokens")).collect()[0][0],
        row_count(word_counts),
        num_shards,
    )


def _compute_counts_of_counts(
    spark: SparkSession, folder: str, order: int, num_shards: int
) -> list[list[int]]:
    """Return each order's total count and its numbers of n-grams with count 1, 2, 3, 4 and 5+."""
    get_ngram_dir = _distribute_model_files(spark, folder)

    def compute_partial_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts_of_counts = np.zeros((order, 6), np.int64)
        for shard_id in (
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        ):
            for n, order_counts in enumerate(counts_of_counts, start=1):
                shard = MemoryMappedHashTable(
                    get_table_dir(get_ngram_dir(), n), len(COUNT_FIELDS)
                ).shard(shard_id)
                counts = shard.values[0][shard.codes]
                order_counts += [
                    counts.sum(),
                    *np.bincount(np.minimum(counts, 5), minlength=6)[1:],
                ]
        yield pa.record_batch(
            {"cell": np.arange(counts_of_counts.size), "n": counts_of_counts.ravel()}
        )

    cell_totals = (
        spark.range(num_shards)
        .mapInArrow(compute_partial_counts, "cell long, n long")
        .groupBy("cell")
        .sum("n")
    )
    return np.reshape(
        [n for _, n in sorted(cell_totals.collect())], (order, -1)
    ).tolist()


def _distribute_model_files(spark: SparkSession, folder: str) -> _Locate:
    """Return a function that resolves ``folder`` to a local path on an executor.

    A mounted directory is memory-mapped in place. Spark copies a remote one to each executor.
    """
    if path := task_files.mounted_path(folder):
        return lambda: path
    spark.sparkContext.addFile(folder, recursive=True)
    return partial(SparkFiles.get, folder.rpartition("/")[2])
