"""A hierarchical Pitman-Yor bigram model (Teh, 2006), trained by Gibbs sampling.

In the Chinese restaurant process representation, each context word has a restaurant over the words
that follow it. These share one parent restaurant, which has a customer for each child table and
backs off to the uniform distribution over the vocabulary plus one unknown word.

Bigrams and words are both sharded, and the full model is never collected on one node. At each
level, predictions are averaged over the samples. The result is stored in back-off form, so a text's
log probability is a sum of one term per word and one per known bigram, each looked up in its shard.
"""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from shoptrail.llm import arrays, batches
from shoptrail.llm.arrays import iter_group_indices, sorted_places
from shoptrail.llm.batches import (
    rows_to_columns,
    flat_map_arrow,
    sanitize_text,
    unique_column_name,
)
from shoptrail.llm.bigrams import (
    END_TOKEN,
    PACKET_SCHEMA,
    RARE,
    SLICE_BYTES,
    Layout,
    pack,
    unpack,
)
from shoptrail.llm.gibbs import (
    MODEL_SHARD_SCHEMA,
    REPLY_SCHEMA,
    REPORT_SCHEMA,
    GibbsSampler,
    TrainingTotals,
)
from shoptrail.llm.seating import PitmanYor
from shoptrail.llm.workspace import Workspace
from shoptrail.operators.joins import fits_broadcast, join_lookup

_SUMS_SCHEMA = (
    "key bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)

# Fixed-point units for serializing partial sums: three counts, then two log probabilities.
_UNITS = np.array([[1], [1], [1], [2**-32], [2**-32]])

# Sentinel context for looking up a rare word as a bigram during scoring. It matches no word key.
_ALONE = RARE - 1


def _apply_per_shard(
    df: DataFrame, func: Callable[[list[dict]], Iterable], output_schema: str
) -> DataFrame:
    """Group by shard and apply ``func`` to each group's rows."""
    schema = batches.arrow_schema(output_schema)

    def process_shard(table: pa.Table) -> pa.Table:
        batch = batches.to_record_batch(
            rows_to_columns(func(table.to_pylist()), len(schema)), schema
        )
        batches.release_memory()
        return pa.table(batch)

    return df.groupBy("shard").applyInArrow(process_shard, output_schema)


@dataclass(frozen=True)
class _Scorer:
    """Distributed scoring steps. A term is a row of (is known, base score, model score)."""

    layout: Layout
    totals: TrainingTotals
    unknown_term: float
    common_terms: np.ndarray | None = None

    def word_terms(self, token_counts: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """Return the terms for the given known words, followed by the unknown-word term."""
        token_counts = np.append(token_counts, 0)
        terms = np.append(terms.view(np.float64), self.unknown_term)
        base_scores = np.log10(
            (token_counts + 1) / (self.totals.tokens + self.totals.words + 1)
        )
        return np.column_stack([token_counts > 0, base_scores, terms])

    def ask(self, texts: pa.Array, text_keys: pa.Array) -> list:
        """Build per-shard lookup requests of bigrams, rare words and the texts containing them."""
        keys, codes, offsets = self.layout.tokens(texts)
        rare_idx = np.flatnonzero(keys[codes] >= RARE)
        text_idx = arrays.offsets_to_segment_ids(offsets)
        pairs = np.concatenate(
            [np.roll(codes, 1) << 32 | codes, len(keys) << 32 | codes[rare_idx]]
        )
        order = np.argsort(pairs)
        keys = np.append(keys, _ALONE)
        pairs = pairs[order]
        text_idx = np.concatenate([text_idx, text_idx[rare_idx]])[order]
        runs = arrays.run_offsets(pairs)
        contexts = keys[pairs[runs[:-1]] >> 32]
        words = keys[pairs[runs[:-1]] & 0xFFFFFFFF]
        packets, text_keys = [], text_keys.to_numpy()
        for shard, idx in iter_group_indices(self.layout.pair_shards(contexts, words)):
            shard_text_idx, pair_offsets = arrays.take_segments(text_idx, runs, idx)
            shard_text_idx, text_codes = arrays.distinct(shard_text_idx)
            columns = (
                contexts[idx],
                words[idx],
                np.diff(pair_offsets),
                text_codes,
                text_keys[shard_text_idx.to_numpy()],
            )
            packets.append((shard, pack(*columns)))
        return rows_to_columns(packets, 2)

    def answer(
        self, shard_data: list[bytes], packets: Iterable[bytes], parts: int
    ) -> list:
        """Compute one shard's partial sums per text, split into ``parts`` partitions by text key."""
        data = shard_data[0] if shard_data else pack(*np.zeros((7, 0)))
        keys, contexts, words, gains, word_keys, token_counts, terms = unpack(data)
        word_terms = self.word_terms(token_counts, terms)
        gains = np.append(gains.astype(np.uint32).view(np.float32), 0)
        known_pairs = (contexts << 32 | words).view(np.int64)
        request_keys, sums = [], []
        for contexts, words, counts, text_codes, text_keys in map(unpack, packets):
            is_unigram = contexts == _ALONE
            terms = self.common_terms[np.minimum(words, len(self.common_terms) - 1)]
            terms[is_unigram] = word_terms[sorted_places(word_keys, words[is_unigram])]
            pairs = sorted_places(keys, contexts) << 32 | sorted_places(keys, words)
            terms[:, 2] += gains[sorted_places(known_pairs, pairs)]
            columns, counts = [
                contexts == END_TOKEN,
                ~is_unigram,
                *terms.T,
            ], counts.view(np.int64)
            request_keys.append(text_keys)
            sums.append(
                [
                    np.bincount(text_codes.view(np.int64), c.repeat(counts))
                    for c in columns
                ]
            )
        request_keys, sums = _sum_by_key(
            np.concatenate(request_keys), np.concatenate(sums, axis=1)
        )
        sums = np.round(sums / _UNITS).astype(np.int64)
        partitions = iter_group_indices(request_keys % parts)
        return rows_to_columns(
            (
                (shard, pack(request_keys[idx], *sums[:, idx]))
                for shard, idx in partitions
            ),
            2,
        )


def _sum_by_key(
    keys: np.ndarray, columns: Iterable[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    keys, inverse = np.unique(keys, return_inverse=True)
    return keys, np.array([np.bincount(inverse, column) for column in columns])


def _aggregate_partial_scores(answers: list[dict]) -> Iterable[tuple]:
    """Aggregate partial sums into ``_SUMS_SCHEMA`` rows.

    Duplicate texts share a key, so each sum is divided by the count of first words (one per text).
    """
    keys, *columns = map(
        np.concatenate, zip(*(unpack(answer["data"]) for answer in answers))
    )
    keys, sums = _sum_by_key(
        keys.view(np.int64), (column.view(np.int64) for column in columns)
    )
    _, n_tokens, n_known, base_score, score = sums * _UNITS / sums[0]
    return zip(
        keys, n_tokens.astype(np.int64), n_known.astype(np.int64), base_score, score
    )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model whose ``shards`` are stored as a table in the shared directory."""

    shards: DataFrame
    shard_bytes: int
    scorer: _Scorer


def _total_text_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(octet_length("text") + 1)).first()[0] or 0


def fit_language_model(
    docs: DataFrame,
    text: str = "text",
    child_prior: PitmanYor = PitmanYor(discount=0.8, strength=10.0),
    parent_prior: PitmanYor = PitmanYor(discount=0.7, strength=10.0),
    burn_in: int = 2,
    samples: int = 3,
    seed: int = 0,
    shard_bytes: int = 20 * 2**20,
    common_words: int = 2**18,
) -> LanguageModel:
    """Fit on all bigrams of every text, averaging ``samples`` Gibbs samples after ``burn_in``.

    Texts are split on ASCII whitespace, A-Z is lowercased, and words are compared by a 63-bit hash.
    An end token is appended, so a null or empty text has one token. Rows are not deduplicated. If
    the input is empty, every token maps to the unknown word, which then has probability 1.

    Each shard holds the bigrams of about ``shard_bytes`` of text. Only the terms of the
    ``common_words`` are sent to every task. Neither setting affects the scores.
    """
    if samples < 1 or burn_in < 0:
        raise ValueError("at least one sample must be kept, after zero or more sweeps")
    spark = docs.sparkSession
    texts = docs.select(sanitize_text(text).alias("text"))
    workspace = Workspace(spark)
    n_bytes = _total_text_bytes(texts)
    n_shards = max(
        math.ceil(n_bytes / shard_bytes), spark.sparkContext.defaultParallelism
    )
    layout = Layout.of(texts, n_bytes, n_shards, common_words)
    sampler = GibbsSampler(layout, child_prior, parent_prior, burn_in, seed)

    packets = flat_map_arrow(texts, sampler.count_pairs, PACKET_SCHEMA, SLICE_BYTES)
    state = workspace.store(
        _apply_per_shard(packets, sampler.first_seating, PACKET_SCHEMA)
    )
    retained_samples = []
    for sweep in range(burn_in + samples):
        reports = flat_map_arrow(
            state.select("data", "shard"), sampler.report_words, REPORT_SCHEMA
        )
        replies = _apply_per_shard(reports, sampler.seat_parent, REPLY_SCHEMA)
        replies = workspace.store(replies.withColumn("sweep", lit(sweep)))
        sums = replies.agg(
            *(F.sum(col("totals")[i]) for i in range(len(TrainingTotals._fields)))
        )
        totals = TrainingTotals(*(value or 0 for value in sums.first()))
        sampler = replace(sampler, history=(*sampler.history, totals))
        if sweep >= burn_in:
            retained_samples.append(replies)
        if len(retained_samples) < samples:
            child_inputs = replies.unionByName(state, allowMissingColumns=True)
            state = workspace.store(
                _apply_per_shard(child_inputs, sampler.seat_children, PACKET_SCHEMA)
            )
            workspace.keep_only(state, *retained_samples)

    for replies in retained_samples:
        state = replies.unionByName(state, allowMissingColumns=True)
    model = workspace.store(
        _apply_per_shard(state, sampler.back_off_form, MODEL_SHARD_SCHEMA)
    )
    workspace.keep_only(model)
    return LanguageModel(model, shard_bytes, _build_scorer(sampler, model))


def _build_scorer(sampler: GibbsSampler, model: DataFrame) -> _Scorer:
    """Collect the common-word terms into a scorer, with a final all-zero row for rare words."""
    unknown_prob = np.mean(
        [sampler.parent_chance(0, sweep) for sweep in sampler.kept_sweeps]
    )
    scorer = _Scorer(sampler.layout, sampler.history[-1], math.log10(unknown_prob))
    common_terms = np.zeros((len(sampler.layout.common) + 1, 3))
    common_terms[:-1] = scorer.word_terms(np.zeros(0), np.zeros(0))
    for (packet,) in model.select("common").collect():
        keys, token_counts, terms = unpack(packet)
        common_terms[keys] = scorer.word_terms(token_counts, terms)[:-1]
    return replace(scorer, common_terms=common_terms)


def _compute_partial_scores(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Return packets of each model shard's partial sums for ``texts`` (text, key).

    A shard is replicated if it has a hot bigram, or if the input is larger than the training data.
    Requests are then salted by source partition id to spread them across the replicas.
    """
    scorer = model.scorer
    schema = batches.arrow_schema(PACKET_SCHEMA)
    token_fraction = (col("tokens") + 1) / (scorer.totals.tokens + scorer.layout.shards)
    n_tasks = _total_text_bytes(texts) / (2 * model.shard_bytes)
    shards = model.shards.withColumn("replicas", floor(token_fraction * n_tasks) + 1)

    requests = flat_map_arrow(texts, scorer.ask, PACKET_SCHEMA, SLICE_BYTES)
    requests = requests.withColumn("sender", spark_partition_id())
    requests = join_lookup(
        requests, shards.select("shard", "replicas"), ["shard"], "left"
    )
    n_replicas = coalesce("replicas", lit(int(n_tasks / scorer.layout.shards) + 1))
    requests = requests.select(
        "shard", (col("sender") % n_replicas).alias("replica"), "data"
    )
    replica_ids = explode(sequence(lit(0), col("replicas") - 1))
    shards = shards.select("shard", replica_ids.alias("replica"), "data")

    def score_requests(shard: pa.Table, packets: pa.Table) -> pa.Table:
        if not len(packets):
            return schema.empty_table()
        payloads = (packet.as_py() for packet in packets["data"])
        sums = scorer.answer(
            shard["data"].to_pylist(), payloads, parts=int(2 * n_tasks) + 1
        )
        return pa.table(batches.to_record_batch(sums, schema))

    cogrouped = shards.groupBy("shard", "replica").cogroup(
        requests.groupBy("shard", "replica")
    )
    return cogrouped.applyInArrow(score_requests, PACKET_SCHEMA)


def score_texts(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add the log10 probability of each full text as ``score``, and its ``perplexity``.

    Also adds ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` and
    ``base_score`` (an add-one smoothed unigram baseline). A null text is treated as empty and has
    only the end token. Identical texts, matched by a 64-bit hash, get identical scores. Other
    columns do not affect the scores, and empty input returns no rows.
    """
    key_col = unique_column_name(docs, "_key")
    sums_col = unique_column_name(docs, "_sums")
    keyed = docs.withColumn(key_col, xxhash64(sanitize_text(text)))
    partial_scores = _compute_partial_scores(
        keyed.select(sanitize_text(text), key_col).toDF("text", "key"), model
    )
    sums = Workspace(docs.sparkSession).store(
        _apply_per_shard(partial_scores, _aggregate_partial_scores, _SUMS_SCHEMA)
    )
    lookup = sums.select(
        col("key").alias(key_col), struct(sums.columns[1:]).alias(sums_col)
    )
    score_columns = {
        "n_tokens": col(sums_col).n_tokens,
        "n_known": col(sums_col).n_known,
        "train_tokens": lit(model.scorer.totals.tokens).cast("bigint"),
        "base_score": col(sums_col).base_score,
        "score": col(sums_col).score,
        "perplexity": F.pow(10, -col(sums_col).score / col(sums_col).n_tokens),
    }
    scored = join_lookup(keyed, lookup, [key_col], is_small=fits_broadcast(sums))
    return scored.withColumns(score_columns).drop(key_col, sums_col)
