"""Toxicity scoring on deobfuscated document text.

Texts are restored by ``deobfuscation``, and their words and character n-grams are hashed to feature
slots (``word_features``). The labels are used to select *toxic* slots, in any language. A logistic
regression then scores the toxic slots present in the text, along with the density of toxic words
overall and in the densest passage. This keeps an abusive passage from being diluted by a long
document, while a few scattered borderline words carry little weight.

An n-gram is selected only if several distinct words support it. One seen in a single insult does
not generalize to other words containing it: "worthless" says nothing about "worth".
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from reachbook.llm.arrays import to_list_array, offsets_from, parent_indices, count_keys
from reachbook.llm.batches import select_id_and_text, map_texts, sliced, apply_text_udf
from reachbook.llm.characters import LETTER, extract_lowercase_words
from reachbook.llm.deobfuscation import CharacterModel, train_character_model
from reachbook.llm.logistic import LinearModel, bounded_sample, fit_logistic
from reachbook.llm.word_features import WordFeatures
from reachbook.workspace import materialize

THRESHOLD = 0.3
MAX_EXAMPLES = 30_000
# Long texts contain almost any word by chance, so an example gets full weight for a word only if
# its term frequency is at least one in this many. Below that, the weight is proportional.
PROMINENT_WORDS = 100
# Minimum count and share of toxic examples needed to select a slot.
# Each word contributes at most one example to the support of its n-grams.
MIN_TOXIC_EXAMPLES = 2.2
MIN_TOXIC_SHARE = 0.7
# Each threshold on toxic words per passage is also a feature, for both the peak and the mean.
PASSAGE_WORDS = 200
PEAK_LEVELS = (1, 2, 3, 4, 6, 8)
MEAN_LEVELS = (1, 2, 3)
REG_STRENGTH = 0.3
# Example weights are fixed-point integers, so their sums do not depend on task order.
_WEIGHT_SCALE = 1_000_000


class ToxicityModel(NamedTuple):
    """The deobfuscation language model, the sorted toxic ``slots`` and their regression weights."""

    characters: CharacterModel
    slots: np.ndarray
    regression: LinearModel

    def score(self, texts: pa.Array) -> pa.DoubleArray:
        """Return the probability that each text is toxic."""
        features = _extract_features(self.characters.restore(texts), self.slots)
        weights = self.regression.weights[features.flatten().to_numpy()]
        weight_sums = np.bincount(parent_indices(features), weights, len(texts))
        log_odds = self.regression.intercept + weight_sums
        return pa.array((1 + np.tanh(log_odds / 2)) / 2)


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Train the language model on all ``docs`` and the classifier on ``labels`` (doc_id, toxic).

    Labelled documents are sampled by hash down to ``max_examples``. Null labels are ignored, texts
    are deduplicated, and conflicting labels resolve to toxic. With no toxic examples, every text
    scores below 0.1.
    """
    char_model = train_character_model(docs)
    doc_labels = (
        labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("int")).alias("label"))
    )
    labelled = select_id_and_text(docs).join(
        broadcast(bounded_sample(doc_labels, max_examples)), "doc_id"
    )
    deduplicated = labelled.groupBy("text").agg(F.max("label").alias("label"))
    deobfuscated = map_texts(
        deduplicated, lambda texts: [char_model.restore(texts)], "text string"
    )
    examples = materialize(deobfuscated, "restored-examples")
    slots = _select_toxic_slots(_word_counts(examples))
    features = map_texts(
        examples, lambda texts: [_extract_features(texts, slots)], "features array<int>"
    )
    regression = fit_logistic(
        features, len(slots) + len(PEAK_LEVELS + MEAN_LEVELS), REG_STRENGTH
    )
    return ToxicityModel(char_model, slots, regression)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for each row, based only on its text.

    Texts are never truncated. A null or empty text scores the same as one with no toxic words.
    """
    return docs.select("doc_id", _score(model).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows that score below ``threshold``, preserving all columns."""
    return docs.filter(_score(model) < threshold)


def _score(model: ToxicityModel) -> Column:
    return apply_text_udf(model.score, "double")


def _word_counts(examples: DataFrame) -> DataFrame:
    """Return weighted example counts per word (``text``): overall (``n``) and ``toxic``."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            words = extract_lowercase_words(batch["text"], made_of=[LETTER])
            encoded = words.flatten().dictionary_encode()
            lengths = words.value_lengths().to_numpy()
            pairs, freq = count_keys(
                parent_indices(words) << 32 | encoded.indices.to_numpy()
            )
            rows, word_ids = np.divmod(pairs, 1 << 32)
            weights = np.minimum(
                _WEIGHT_SCALE * PROMINENT_WORDS * freq // lengths[rows], _WEIGHT_SCALE
            )
            toxic_weights = weights * batch["label"].to_numpy()[rows]
            yield pa.record_batch(
                {
                    "text": encoded.dictionary,
                    "n": np.bincount(word_ids, weights).astype(np.int64),
                    "toxic": np.bincount(word_ids, toxic_weights).astype(np.int64),
                }
            )

    partial_counts = examples.mapInArrow(count_words, "text string, n long, toxic long")
    return partial_counts.groupBy("text").agg(
        F.sum("n").alias("n"), F.sum("toxic").alias("toxic")
    )


def _select_toxic_slots(word_counts: DataFrame) -> np.ndarray:
    """Collect slots seen mostly in toxic examples. The hash space bounds the result size."""

    def explode_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            features = WordFeatures(batch["text"])
            counts = batch.select(["n", "toxic"]).take(features.owns)
            support = counts["toxic"].to_numpy().copy()
            support[features.distinct :] = support[features.distinct :].clip(
                max=_WEIGHT_SCALE
            )
            columns = [features.slots, support, *counts.columns]
            yield pa.record_batch(columns, ["slot", "support", "n", "toxic"])

    has_min_support = f"sum(support) >= {MIN_TOXIC_EXAMPLES * _WEIGHT_SCALE}"
    toxic_slots = (
        word_counts.mapInArrow(
            explode_slots, "slot int, support long, n long, toxic long"
        )
        .groupBy("slot")
        .agg(
            expr(
                f"{has_min_support} AND sum(toxic) >= {MIN_TOXIC_SHARE} * sum(n) AS telling"
            )
        )
        .filter("telling")
    )
    return np.sort(toxic_slots.toArrow()["slot"].to_numpy())


def _extract_features(texts: pa.Array, slots: np.ndarray) -> pa.ListArray:
    """Return each text's active feature indices: its matches in ``slots``, then density levels."""
    hashed = WordFeatures(texts)
    slot_idx = np.searchsorted(slots, hashed.slots)
    is_selected = np.append(slots, -1)[slot_idx] == hashed.slots
    word_slots = _group_into_lists(
        hashed.owns[is_selected], slot_idx[is_selected], hashed.distinct
    )
    is_toxic = word_slots.value_lengths().to_numpy()[hashed.words] > 0
    matches = word_slots.take(hashed.words[is_toxic])
    pairs = np.unique(
        hashed.rows[is_toxic][parent_indices(matches)] << 32
        | matches.flatten().to_numpy()
    )

    n_texts = len(texts)
    peak = _peak_density(hashed.rows, is_toxic, n_texts)
    n_passages = np.maximum(
        np.bincount(hashed.rows, minlength=n_texts) / PASSAGE_WORDS, 1
    )
    mean = np.bincount(hashed.rows[is_toxic], minlength=n_texts) / n_passages
    level_flags = np.hstack(
        [peak[:, None] >= PEAK_LEVELS, mean[:, None] >= MEAN_LEVELS]
    )
    (rows, slot_idx), (level_rows, levels) = np.divmod(pairs, 1 << 32), np.nonzero(
        level_flags
    )
    return _group_into_lists(
        np.append(rows, level_rows), np.append(slot_idx, len(slots) + levels), n_texts
    )


def _peak_density(rows: np.ndarray, is_toxic: np.ndarray, n_texts: int) -> np.ndarray:
    """Return each text's maximum toxic word count over a sliding window of ``PASSAGE_WORDS``."""
    positions = np.flatnonzero(is_toxic) + PASSAGE_WORDS * rows[is_toxic]
    counts = np.searchsorted(positions, positions + PASSAGE_WORDS) - np.arange(
        len(positions)
    )
    peaks = np.zeros(n_texts, np.int64)
    np.maximum.at(peaks, rows[is_toxic], counts)
    return peaks


def _group_into_lists(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> pa.ListArray:
    grouped_values = values[np.argsort(group_ids, kind="stable")].astype(np.int32)
    return to_list_array(
        grouped_values, offsets_from(np.bincount(group_ids, minlength=n_groups))
    )
