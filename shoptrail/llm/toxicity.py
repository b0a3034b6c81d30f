"""Toxicity scoring with weak supervision.

Cheap labelling functions (voters) are applied to each text: hand-written lexicons, regex patterns,
and word and stem lexicons induced from any available labels. A generative label model estimates
their accuracies and correlations from the votes on all documents. Its posterior labels then train
a linear classifier, which also learns terms that no voter covers.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    broadcast,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    xxhash64,
)

from shoptrail.llm import arrays
from shoptrail.llm.batches import flat_map_arrow, sanitize_text, with_arrow_columns
from shoptrail.llm.label_model import (
    FeatureMatrix,
    LabelModel,
    fit_label_model,
    fit_logistic,
    sigmoid,
)
from shoptrail.llm.near_duplicates import near_duplicate_groups
from shoptrail.llm.words import Words, split_letter_words
from shoptrail.llm.workspace import Workspace

# Abusive English words by category. Each category is a voter.
LEXICONS = {
    "insults": "idiot idiots imbecile moron morons cretin dumbass jerk loser losers clown scumbag",
    "contempt": "stupid dumb idiotic moronic brainless pathetic worthless disgusting despicable",
    "dehumanising": "scum trash filth vermin subhuman lowlife degenerates",
    "profanity": "fuck fucking fucker motherfucker shit bullshit asshole bitch bastard cunt whore",
}

# Abusive English phrases, matched case-insensitively. Each pattern is a voter.
PATTERNS = {
    "name-calling": r"\byou(?: are|'re)? (?:such |so )?(?:an? )?(?:idiot|moron|loser|stupid|ugly)",
    "threat": r"\b(?:will|'ll|gonna|going to) (?:kill|hurt|strangle|stab|shoot) you\b",
    "death wish": r"\b(?:kill yourself|go die|drop dead|hope you die|deserves? to die)\b",
    "dismissal": r"\b(?:shut up|go to hell|screw you|piss off|nobody likes you|i hate you)\b",
    "masked profanity": r"\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[*#$]{2}hole)",
}

# Lower bounds of the purity buckets that group induced terms into lexicons.
PURITY_THRESHOLDS = (0.4, 0.55, 0.7, 0.85)

# Similarity threshold and shingle size for near-duplicates: one word in twenty may differ.
_DEDUP_SIMILARITY = 0.7
_DEDUP_SHINGLE_WORDS = 3

_STEM_BYTES = 5
_PURITY_SMOOTHING = (
    3  # Pseudo-count of documents with average toxicity added to each term.
)
_SHORT_TEXT_WORDS = 100  # Longer texts are down-weighted in the term counts.
_SLICE_BYTES = 4 * 2**20
_NUM_MANUAL_VOTERS = len(PATTERNS) + len(LEXICONS)
_NUM_INDUCED_VOTERS = 2 * len(PURITY_THRESHOLDS)


def _hash_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return term hashes (even for words, odd for stems) and the text index of each."""
    text_ids = arrays.offsets_to_segment_ids(words.offsets)
    is_long = words.ends - words.starts > _STEM_BYTES
    stems = arrays.hash_spans(
        words.data, words.starts[is_long], np.full(is_long.sum(), _STEM_BYTES)
    )
    terms = np.concatenate([words.hashes() << 1, stems | 1])
    return terms.view(np.int64), np.concatenate([text_ids, text_ids[is_long]])


def _count_term_frequencies(
    text_ids: np.ndarray, term_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct (text id, term id) pairs and the frequency of each."""
    pairs = np.sort(text_ids << 32 | term_ids)
    offsets = arrays.run_offsets(pairs)
    pairs = pairs[offsets[:-1]]
    return pairs >> 32, pairs & 0xFFFFFFFF, np.diff(offsets)


def _quantize_for_exact_sum(values: np.ndarray) -> np.ndarray:
    """Round to multiples of a power of two, so that sums do not depend on summation order."""
    return np.round(values * 1024) / 1024


def _effective_doc_count(term_freqs: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    """Return a text's weighted document count for a term that occurs ``term_freqs`` times in it.

    A long text contains many rare terms by chance, so its label is weak evidence for any one of
    them unless that term occurs repeatedly.
    """
    length_norm = np.sqrt(np.maximum(word_counts / _SHORT_TEXT_WORDS, 1))
    return _quantize_for_exact_sum(np.log2(1 + term_freqs) / length_norm)


def _purity(toxic, docs, base_rate: float):
    """Return smoothed purity: 0 at the base rate, near 1 for a frequent, toxic-only term."""
    return (toxic - base_rate * docs) / ((1 - base_rate) * (docs + _PURITY_SMOOTHING))


@dataclass(frozen=True)
class TermCounts:
    """Sorted informative ``terms``, with weighted counts of all ``docs`` and of ``toxic`` ones."""

    terms: np.ndarray
    toxic: np.ndarray
    docs: np.ndarray
    base_rate: float

    @classmethod
    def of(cls, examples: DataFrame) -> "TermCounts":
        """Count terms in materialised ``examples`` (text, label) and keep all informative ones."""

        def count_batch(texts: pa.Array, labels: pa.Array) -> list:
            words = split_letter_words(texts)
            terms, text_ids = _hash_terms(words)
            terms, term_ids = arrays.distinct(terms)
            text_ids, term_ids, term_freqs = _count_term_frequencies(text_ids, term_ids)
            doc_weights = _effective_doc_count(term_freqs, words.counts[text_ids])
            toxic_weights = doc_weights * labels.to_numpy()[text_ids]
            return [
                terms,
                np.bincount(term_ids, toxic_weights),
                np.bincount(term_ids, doc_weights),
            ]

        toxic, docs = examples.agg(F.sum("label"), count("label")).first()
        base_rate = (toxic or 0) / (docs + 1)
        schema = "term bigint, toxic double, docs double"
        purity = _purity(col("toxic"), col("docs"), base_rate)
        informative_terms = (
            flat_map_arrow(
                examples.select("text", "label"), count_batch, schema, _SLICE_BYTES
            )
            .groupBy("term")
            .agg(F.sum("toxic").alias("toxic"), F.sum("docs").alias("docs"))
            .filter(purity >= PURITY_THRESHOLDS[0] * 2 / 3)
            .toArrow()
            .sort_by("term")
        )
        return cls(
            *(column.to_numpy() for column in informative_terms.columns), base_rate
        )

    def features(
        self, texts: pa.Array, labels: pa.Array | None = None
    ) -> FeatureMatrix:
        """Build features: log hit counts per pattern and lexicon, log length, intercept and terms.

        Pass ``labels`` for texts that were counted as examples. Their own contribution is
        subtracted (leave-one-out) to prevent label leakage through the induced lexicons.
        """
        words = split_letter_words(texts)
        terms, text_ids = _hash_terms(words)
        hits = np.zeros((len(texts), _NUM_MANUAL_VOTERS + _NUM_INDUCED_VOTERS))
        for column, pattern in enumerate(PATTERNS.values()):
            hits[:, column] = pc.match_substring_regex(texts, pattern, ignore_case=True)
        lexicon_words = split_letter_words(pa.array(LEXICONS.values()))
        entries = arrays.lookup_indices(
            (lexicon_words.hashes() << 1).view(np.int64), terms
        )
        columns = (
            len(PATTERNS)
            + arrays.offsets_to_segment_ids(lexicon_words.offsets)[
                entries[entries >= 0]
            ]
        )
        np.add.at(hits, (text_ids[entries >= 0], columns), 1)

        terms, codes = arrays.distinct(terms)
        term_ids = arrays.sorted_places(self.terms, terms.to_numpy())[codes]
        text_ids, term_ids, term_freqs = _count_term_frequencies(
            text_ids[term_ids >= 0], term_ids[term_ids >= 0]
        )
        toxic = self.toxic[term_ids]
        docs = self.docs[term_ids]
        if labels is not None:
            doc_labels = labels.to_numpy(False)[text_ids]
            doc_weights = _effective_doc_count(
                term_freqs, words.counts[text_ids]
            ) * ~np.isnan(doc_labels)
            toxic = toxic - doc_weights * np.nan_to_num(doc_labels)
            docs = docs - doc_weights
        buckets = (
            np.searchsorted(
                PURITY_THRESHOLDS, _purity(toxic, docs, self.base_rate) + 1e-9
            )
            - 1
        )
        columns = _NUM_MANUAL_VOTERS + 2 * buckets + self.terms[term_ids] % 2
        np.add.at(
            hits,
            (text_ids[buckets >= 0], columns[buckets >= 0]),
            term_freqs[buckets >= 0],
        )

        dense = np.column_stack(
            [np.log2(1 + hits), np.log10(1 + words.counts), np.ones(len(hits))]
        )
        offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1))
        return FeatureMatrix(dense, term_ids, offsets, len(self.terms))

    def votes(self, texts: pa.Array, labels: pa.Array | None = None) -> np.ndarray:
        """Return flags for at least one hit per pattern and lexicon, and two per lexicon."""
        log_hits = self.features(texts, labels).dense[
            :, : _NUM_MANUAL_VOTERS + _NUM_INDUCED_VOTERS
        ]
        return np.column_stack([log_hits > 0, log_hits[:, len(PATTERNS) :] > 1])


@dataclass(frozen=True)
class ToxicityModel:
    """Classifier ``weights`` for the ``vocabulary`` features, and the training label model."""

    vocabulary: TermCounts
    weights: np.ndarray
    label_model: LabelModel


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_examples: int = 20_000,
) -> ToxicityModel:
    """Fit a toxicity model on ``docs``, some or none of which have a 0/1 label in ``labels``.

    The label model is fitted on the votes for all documents. The classifier and the induced
    lexicons are fitted on at most ``max_examples`` labelled and as many unlabelled documents,
    sampled by id hash, and keep every informative term in these examples.

    Null labels, and labels with null or unknown ids, are ignored. Identical texts are deduplicated
    and conflicting labels are averaged. Each near-duplicate group also becomes one example and
    votes once; if its labels disagree, one example per class is kept. With no input rows, the model
    relies only on the hand-written voters.
    """
    workspace = Workspace(docs.sparkSession)
    texts = docs.select(doc_id, sanitize_text(text)).toDF("doc", "text")
    known_labels = labels.select(doc_id, col(label).cast("double")).toDF("doc", "label")
    sampled = workspace.store(_sample_examples(texts, known_labels, max_examples))
    examples = _deduplicate_examples(texts.join(broadcast(sampled), "doc"), workspace)
    unsampled = texts.join(broadcast(sampled), "doc", "anti")

    voters = TermCounts.of(examples.dropna())
    label_model = _fit_label_model_from_votes(
        examples.unionByName(unsampled, allowMissingColumns=True), voters
    )

    def fill_missing_labels(batch: pa.Array, batch_labels: pa.Array) -> list:
        posterior = label_model.posterior(voters.votes(batch, batch_labels))
        return [
            _quantize_for_exact_sum(pc.coalesce(batch_labels, posterior).to_numpy())
        ]

    examples = workspace.store(
        with_arrow_columns(
            examples, ["text", "label"], fill_missing_labels, "label double"
        )
    )
    vocabulary = TermCounts.of(examples)
    weights = _fit_classifier(examples, vocabulary)
    workspace.keep_only()
    return ToxicityModel(vocabulary, weights, label_model)


def _sample_examples(texts: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` ids with their labels, and up to ``limit`` unlabelled ids."""
    ids = texts.select("doc", lit(True).alias("exists"))
    merged = (
        ids.unionByName(labels, allowMissingColumns=True)
        .dropna(subset="doc")
        .groupBy("doc")
    )
    merged = merged.agg(avg("label").alias("label"), bool_or("exists").alias("exists"))
    labelled, unlabelled = (
        merged.filter(col("exists") & condition)
        .orderBy(xxhash64("doc"), "doc")
        .limit(limit)
        for condition in (isnotnull("label"), isnull("label"))
    )
    return labelled.union(unlabelled).drop("exists")


def _deduplicate_examples(examples: DataFrame, workspace: Workspace) -> DataFrame:
    """Keep one example per near-duplicate group and known class, or one if it has no labels.

    Counting every duplicate would make the harmless words of a toxic text look abusive. Duplicates
    from different classes are both kept, since the few words that differ are the informative ones.
    """
    distinct = examples.groupBy("text").agg(avg("label").alias("label"))
    distinct = workspace.store(distinct.withColumn("doc", xxhash64("text")))
    groups = near_duplicate_groups(
        distinct, "doc", "text", _DEDUP_SHINGLE_WORDS, _DEDUP_SIMILARITY
    )
    representatives = (
        groups.join(distinct.select("doc", F.round("label").alias("verdict")), "doc")
        .groupBy("component_id", "verdict")
        .agg(F.min("doc").alias("doc"))
        .withColumn(
            "verdicts", count("verdict").over(Window.partitionBy("component_id"))
        )
        .filter(isnotnull("verdict") | (col("verdicts") == 0))
        .select("doc")
    )
    return distinct.join(
        broadcast(workspace.store(representatives)), "doc", "semi"
    ).drop("doc")


def _fit_label_model_from_votes(corpus: DataFrame, voters: TermCounts) -> LabelModel:
    """Fit the label model on vote pattern counts. The voter count bounds the number of patterns."""
    bits = np.arange(voters.votes(pa.array([""])).shape[1])

    def encode_votes(texts: pa.Array, batch_labels: pa.Array) -> list:
        return [voters.votes(texts, batch_labels) @ (1 << bits), pc.round(batch_labels)]

    vote_masks = flat_map_arrow(
        corpus.select("text", "label"), encode_votes, "votes bigint, label double"
    )
    pattern_counts = vote_masks.groupBy("votes", "label").count().toArrow()
    pattern_counts = pattern_counts.sort_by(
        [("votes", "ascending"), ("label", "ascending")]
    )
    patterns, labels, counts = (column.to_numpy() for column in pattern_counts.columns)
    votes = patterns[:, None] >> bits & 1
    return fit_label_model(
        votes, counts, labels, votes[:, :_NUM_MANUAL_VOTERS].any(axis=1)
    )


def _fit_classifier(examples: DataFrame, vocabulary: TermCounts) -> np.ndarray:
    # Under the prior, it takes two hits from hand-written voters to classify a text as toxic.
    # Induced lexicons are weighted by purity bucket, and text length has zero weight.
    dense_prior = np.concatenate(
        [
            np.full(_NUM_MANUAL_VOTERS, 2.0),
            np.arange(_NUM_INDUCED_VOTERS) // 2,
            [0.0, -3.0],
        ]
    )

    def extract_features(texts: pa.Array, labels: pa.Array) -> list:
        matrix = vocabulary.features(texts, labels)
        terms = pa.LargeListArray.from_arrays(matrix.offsets, matrix.indices)
        return [
            arrays.hash_strings(texts).view(np.int64),
            list(matrix.dense),
            terms,
            labels,
        ]

    schema = "hash bigint, dense array<double>, terms array<int>, label double"
    rows = flat_map_arrow(
        examples.select("text", "label"), extract_features, schema
    ).toArrow()
    _, dense, terms, targets = (
        column.combine_chunks() for column in rows.sort_by("hash").columns
    )
    features = FeatureMatrix(
        dense.flatten().to_numpy().reshape(-1, len(dense_prior)),
        terms.flatten().to_numpy(),
        arrays.lengths_to_offsets(terms.value_lengths().to_numpy()),
        len(vocabulary.terms),
    )
    prior = np.append(dense_prior, np.zeros(features.width))
    penalties = np.append(np.full(len(dense_prior), 0.25), np.full(features.width, 0.5))
    return fit_logistic(features, targets.to_numpy(), prior, penalties)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add each full text's toxicity probability as ``score``, and ``predicted`` as 0 or 1.

    A score of exactly 0.5 is predicted toxic. Null text is scored as an empty string. Duplicate
    rows get the same score, and other columns have no effect. No shuffle is required.
    """

    def score_batch(texts: pa.Array) -> list:
        return [sigmoid(model.vocabulary.features(texts).times(model.weights))]

    scores = with_arrow_columns(
        docs, [sanitize_text(text)], score_batch, "score double"
    )
    return scores.withColumn("predicted", (col("score") >= 0.5).cast("int"))
