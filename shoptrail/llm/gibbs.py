"""Gibbs sampling steps for a sharded hierarchical Chinese restaurant process.

A sweep has two steps. The word shards sum each word's table counts and resample the parent's
seating. The pair shards then sample each restaurant's auxiliary variable and each word's parent
probability, and resample every pair's seating. Each step consumes the rows sent to one shard and
emits rows for other shards.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shoptrail.llm import arrays
from shoptrail.llm.arrays import iter_group_indices, sorted_places, sorted_union
from shoptrail.llm.batches import rows_to_columns
from shoptrail.llm.bigrams import END_TOKEN, RARE, Layout, pack, unpack
from shoptrail.llm.seating import PitmanYor, sample_gamma

REPORT_SCHEMA = "shard int, sender int, data binary"
# The row a word shard sends to itself has a null sender and holds its partial parent totals.
REPLY_SCHEMA = "shard int, sender int, data binary, totals array<bigint>"
MODEL_SHARD_SCHEMA = "shard int, tokens bigint, data binary, common binary"


class TrainingTotals(NamedTuple):
    """Counts of training ``tokens``, distinct ``words``, and parent ``customers`` and ``tables``."""

    tokens: int = 0
    words: int = 0
    customers: int = 0
    tables: int = 0


class _Pairs(NamedTuple):
    """A shard's pairs, as indices into ``keys``. ``table_sums`` accumulates post-burn-in samples."""

    keys: np.ndarray
    contexts: np.ndarray
    words: np.ndarray
    customers: np.ndarray
    tables: np.ndarray
    table_sums: np.ndarray

    @classmethod
    def read(cls, data: bytes) -> "_Pairs":
        keys, *columns = unpack(data)
        return cls(keys, *(column.view(np.int64) for column in columns))


def _extract_seating(rows: list[dict]) -> _Pairs:
    """Deserialize the pairs in a shard's single non-reply row, or return empty pairs if absent."""
    payloads = (row["data"] for row in rows if row["sweep"] is None)
    return _Pairs.read(
        next(payloads, None) or pack(*np.zeros((len(_Pairs._fields), 0)))
    )


def _sum_by_index(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(indices, values, size).astype(np.int64)


@dataclass(frozen=True)
class GibbsSampler:
    """Per-shard training steps. ``history`` holds the totals of each sweep so far."""

    layout: Layout
    children: PitmanYor
    parent: PitmanYor
    burn_in: int
    seed: int
    history: tuple[TrainingTotals, ...] = ()

    def _keys(self, words: np.ndarray, stream_id: int) -> np.ndarray:
        """Derive RNG keys that differ by word, sweep and stream."""
        seed_seq = np.random.SeedSequence([self.seed, len(self.history), stream_id])
        return arrays.mix64(
            self.layout.hashes(words) ^ seed_seq.generate_state(1, np.uint64)
        )

    def count_pairs(self, texts: pa.Array) -> list:
        """Count each distinct pair in ``texts`` and pack the partial counts by target shard."""
        keys, codes, _ = self.layout.tokens(texts)
        pairs, counts = np.unique(np.roll(codes, 1) << 32 | codes, return_counts=True)
        contexts = keys[pairs >> 32]
        words = keys[pairs & 0xFFFFFFFF]
        groups = iter_group_indices(self.layout.pair_shards(contexts, words))
        partials = (
            (shard, pack(contexts[idx], words[idx], counts[idx]))
            for shard, idx in groups
        )
        return rows_to_columns(partials, 2)

    def first_seating(self, partials: list[dict]) -> Iterator[tuple]:
        """Initialize a shard's seating by summing its partial counts, unpacked one at a time."""
        keys = sorted_union(
            column for row in partials for column in unpack(row["data"])[:2]
        )

        def iter_pair_counts() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for contexts, words, counts in (unpack(row["data"]) for row in partials):
                yield sorted_places(keys, contexts) << 32 | sorted_places(
                    keys, words
                ), counts

        pairs = sorted_union(partial_pairs for partial_pairs, _ in iter_pair_counts())
        customers = np.zeros(len(pairs), np.uint64)
        for partial_pairs, counts in iter_pair_counts():
            customers[sorted_places(pairs, partial_pairs)] += counts
        tables = np.round(customers**self.children.discount)
        seating = _Pairs(
            keys, pairs >> 32, pairs & 0xFFFFFFFF, customers, tables, 0 * customers
        )
        yield partials[0]["shard"], pack(*seating)

    def report_words(self, shard_data: pa.Array, shard_ids: pa.Array) -> list:
        """Report each word's token count and table counts (as word and as context) to its shard."""
        reports = []
        for sender, pairs in zip(
            shard_ids.to_pylist(), map(_Pairs.read, shard_data.to_pylist())
        ):
            n_keys = len(pairs.keys)
            columns = (
                pairs.keys,
                _sum_by_index(pairs.words, pairs.customers, n_keys),
                _sum_by_index(pairs.words, pairs.tables, n_keys),
                _sum_by_index(pairs.contexts, pairs.tables, n_keys),
            )
            for shard, idx in iter_group_indices(self.layout.word_shards(pairs.keys)):
                reports.append(
                    (shard, sender, pack(*(column[idx] for column in columns)))
                )
        return rows_to_columns(reports, 3)

    def seat_parent(self, reports: list[dict]) -> Iterator[tuple]:
        """Reply to each report with per-word parent customers, parent tables and context tables."""
        payloads = [unpack(report["data"]) for report in reports]
        shard = reports[0]["shard"]
        keys, *counts = map(np.concatenate, zip(*payloads))
        keys, codes = np.unique(keys, return_inverse=True)
        tokens, customers, context_tables = (
            _sum_by_index(codes, column, len(keys)) for column in counts
        )
        tables = np.ones_like(customers)
        if self.history:
            prev_totals = self.history[-1]
            rng_key = self._keys(np.array([END_TOKEN]), 0)
            rate = self.parent.draw_openness(
                np.array([prev_totals.tables]), rng_key
            ) / (prev_totals.words + 1)
            tables = self.parent.draw_tables(
                customers, rate * tables, self._keys(keys, 1)
            )
        totals = [tokens.sum(), len(keys), customers.sum(), tables.sum()]
        yield shard, None, pack(keys, tokens, customers, tables, context_tables), totals
        split_points = np.cumsum([len(payload[0]) for payload in payloads])
        for report, idx in zip(reports, np.split(codes, split_points)):
            yield report["sender"], shard, pack(
                customers[idx], tables[idx], context_tables[idx]
            ), None

    def _replied(self, pairs: _Pairs, rows: list[dict], sweep: int) -> np.ndarray:
        """Return the three count arrays from a sweep's replies, aligned with the shard's keys."""
        replies = {row["sender"]: row["data"] for row in rows if row["sweep"] == sweep}
        counts = np.zeros((3, len(pairs.keys)), np.int64)
        for shard, idx in iter_group_indices(self.layout.word_shards(pairs.keys)):
            counts[:, idx] = unpack(replies[shard])
        return counts

    def parent_chance(self, table_weight, sweep: int):
        """Return a word's parent probability, given the weight of its tables."""
        totals = self.history[sweep]
        base_weight = self.parent.parent_weight(totals.tables) / (totals.words + 1)
        return (table_weight + base_weight) / (self.parent.strength + totals.customers)

    def seat_children(self, rows: list[dict]) -> Iterator[tuple]:
        """Resample the table counts of the shard's pairs from the latest sweep's replies."""
        pairs = _extract_seating(rows)
        sweep = len(self.history) - 1
        customers, tables, context_tables = self._replied(pairs, rows, sweep)
        weights = sample_gamma(
            customers - self.parent.discount * tables, self._keys(pairs.keys, 2)
        )
        aux_vars = self.children.draw_openness(
            context_tables, self._keys(pairs.keys, 3)
        )
        rates = (
            aux_vars[pairs.contexts] * self.parent_chance(weights, sweep)[pairs.words]
        )
        rng_keys = (
            self._keys(pairs.keys, 4)[pairs.contexts]
            + self._keys(pairs.keys, 5)[pairs.words]
        )
        resampled = pairs._replace(
            tables=self.children.draw_tables(pairs.customers, rates, rng_keys),
            table_sums=pairs.table_sums + pairs.tables * (sweep >= self.burn_in),
        )
        yield rows[0]["shard"], pack(*resampled)

    @property
    def kept_sweeps(self) -> range:
        """The post-burn-in sweeps, whose seatings are used as samples."""
        return range(self.burn_in, len(self.history))

    def _averages(
        self, get_counts: Callable[[int], Iterable[np.ndarray]]
    ) -> np.ndarray:
        """Average each word's parent probability and unnormalized backoff weight after burn-in."""
        total = 0
        for sweep in self.kept_sweeps:
            customers, tables, context_tables = get_counts(sweep)
            parent_probs = self.parent_chance(
                customers - self.parent.discount * tables, sweep
            )
            total += np.stack(
                [parent_probs, self.children.parent_weight(context_tables)]
            )
        return total / len(self.kept_sweeps)

    def back_off_form(self, rows: list[dict]) -> Iterator[tuple]:
        """Build a model shard in backoff form: log10 pair and word terms, plus word token counts.

        A word's term is its parent probability times its normalized backoff weight as a context. A
        pair's term is the factor by which its discounted count raises the backoff probability.
        """
        pairs = _extract_seating(rows)
        parent_probs, weights = self._averages(
            lambda sweep: self._replied(pairs, rows, sweep)
        )
        mean_tables = (pairs.table_sums + pairs.tables) / len(self.kept_sweeps)
        discounted = pairs.customers - self.children.discount * mean_tables
        pair_terms = np.log10(
            1 + discounted / (weights[pairs.contexts] * parent_probs[pairs.words])
        )

        word_data = {
            row["sweep"]: row["data"] for row in rows if row["totals"] is not None
        }
        word_columns = np.zeros((3, 0), np.uint64)
        if word_data:
            keys, tokens = unpack(word_data[self.burn_in])[:2]
            parent_probs, weights = self._averages(
                lambda sweep: unpack(word_data[sweep])[2:]
            )
            word_terms = np.log10(
                parent_probs * weights / (self.children.strength + tokens)
            )
            word_columns = keys, tokens, word_terms.view(np.uint64)
        data = pack(
            *pairs[:3], pair_terms.astype(np.float32).view(np.uint32), *word_columns
        )
        common_words = pack(
            *(column[word_columns[0] < RARE] for column in word_columns)
        )
        yield rows[0]["shard"], pairs.customers.sum(), data, common_words
