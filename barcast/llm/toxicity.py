"""A toxicity classifier trained with positive-unlabelled (PU) learning.

No text is assumed to be clean. Given the fraction `prior` of toxic texts in the corpus, the loss on
clean texts is the loss on unlabelled texts minus `prior` times the loss on toxic ones. Overfitting
drives this estimate below zero, so training corrects it whenever it becomes negative
(Kiryo et al., 2017, "Positive-Unlabeled Learning with Non-Negative Risk Estimator").

The model is linear in the word and stem densities of the whole text. Sampling, feature selection
and corpus scoring run in Spark; only the small matrix of selected features is collected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.llm.arrays import to_list_array, parent_indices, sorted_distinct
from barcast.llm.batches import map_texts, iter_string_slices, decode_strings
from barcast.llm.words import WordBatch
from barcast.session import materialize

_SLOT_BITS = 24
_STEM_LENGTHS = (3, 4, 5, 6, 7)
# Added to every text's word count, so one word in a very short text doesn't get a high density.
_DAMPING_WORDS = 100


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. `max_toxic` and `max_unlabelled` cap the samples, drawn by id hash."""

    max_toxic: int = 5_000
    max_unlabelled: int = 20_000
    max_features: int = 2_000
    steps: int = 400
    learning_rate: float = 0.1
    sparsity: float = 2e-5

    def __post_init__(self):
        if min(self.max_toxic, self.max_unlabelled, self.steps) < 1:
            raise ValueError("sample sizes and steps must be positive")
        if not 0 < self.max_features < 1 << 16:
            raise ValueError("max_features must be between 1 and 65,535")


@dataclass(frozen=True)
class DensityMatrix:
    """A sparse text-by-feature matrix of occurrences per hundred words, in COO format."""

    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.features], self.shape[0]
        )

    def transposed_times(self, gradients: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.features, self.values * gradients[self.rows], self.shape[1]
        )


class FeatureIndex:
    """Vectorizes texts into feature densities for the given hash slots."""

    def __init__(self, slots: np.ndarray):
        self._size = len(slots)
        self._numbers = np.zeros(1 << _SLOT_BITS, np.uint16)
        self._numbers[slots] = np.arange(1, len(slots) + 1)

    def densities(self, texts: list[str]) -> DensityMatrix:
        words = WordBatch(texts)
        text_indices, slots = _hash_features(words)
        feature_ids = self._numbers[slots]
        selected = np.flatnonzero(feature_ids)
        cell_keys, counts = np.unique(
            text_indices[selected] << 16 | feature_ids[selected] - 1, return_counts=True
        )
        values = 100 * counts / (words.counts[cell_keys >> 16] + _DAMPING_WORDS)
        return DensityMatrix(
            cell_keys >> 16, cell_keys & 0xFFFF, values, (len(texts), self._size)
        )


@dataclass(frozen=True)
class ToxicityModel:
    slots: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Score texts from 0 to 1; 0.5 or higher is toxic. Null and empty texts score lowest."""

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            index = FeatureIndex(self.slots)
            for texts in iter_string_slices(batches):
                yield pa.array(
                    _sigmoid(index.densities(texts).times(self.weights) + self.bias)
                )

        return toxicity(text)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    prior: float | None = None,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Train with documents that have `toxic` = 1 in `labels` as positives and all as unlabelled.

    Labels of 0 are used only to estimate `prior` from all labelled documents; if there are none,
    pass `prior` explicitly. Sampled texts are deduplicated, and rows without a `doc_id` are
    excluded. Null labels are ignored, and conflicting labels resolve to toxic. If there are no
    toxic examples, the model classifies nothing as toxic.
    """
    if prior is not None and not 0 < prior < 1:
        raise ValueError("prior must be a share between 0 and 1")
    sample = materialize(_sample_training_texts(docs, labels, settings))
    n_toxic, n_unlabelled = sample.agg(
        F.count_if("toxic"), F.count_if("unlabelled")
    ).first()
    if not n_toxic:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -np.inf)
    prior = prior or _estimate_prior(docs, labels)
    slots = _select_features(sample, n_toxic, n_unlabelled, settings.max_features)
    return ToxicityModel(
        slots, *minimise_risk(*_build_feature_matrix(sample, slots), prior, settings)
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows of `docs` that score below 0.5, unchanged."""
    return docs.filter(model.score("text") < 0.5)


def minimise_risk(
    matrix: DensityMatrix,
    is_toxic: np.ndarray,
    is_unlabelled: np.ndarray,
    prior: float,
    settings: ToxicitySettings,
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias with Adam, minimising the non-negative risk under sigmoid loss.

    Weights are kept non-negative and the bias negative, so a text can only be classified as toxic
    if it contains features that indicate toxicity.
    """
    toxic_weights = prior * is_toxic / is_toxic.sum()
    unlabelled_weights = is_unlabelled / is_unlabelled.sum()
    clean_weights = unlabelled_weights - toxic_weights
    params = np.append(np.zeros(matrix.shape[1]), -1.0)
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, settings.steps + 1):
        scores = _sigmoid(matrix.times(params[:-1]) + params[-1])
        is_overfitting = (clean_weights * scores).sum() < 0
        logit_grads = (
            (-clean_weights if is_overfitting else clean_weights - toxic_weights)
            * scores
            * (1 - scores)
        )
        gradient = np.append(
            matrix.transposed_times(logit_grads) + settings.sparsity, logit_grads.sum()
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        scale = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-3
        params -= settings.learning_rate * first_moment / (1 - 0.9**step) / scale
        params = np.append(np.maximum(params[:-1], 0), min(params[-1], -1.0))
    return params[:-1], float(params[-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _hash_features(words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash slot of every word and each of its stems."""
    stems = [words.stems(length) for length in _STEM_LENGTHS]
    text_indices = np.concatenate(
        [words.owners, *(words.owners[word_indices] for word_indices, _ in stems)]
    )
    hashes = np.concatenate([words.hashes, *(hashes for _, hashes in stems)])
    return text_indices, (hashes >> np.uint64(64 - _SLOT_BITS)).view(np.int64)


def _aggregate_labels(labels: DataFrame) -> DataFrame:
    return labels.groupBy("doc_id").agg(
        F.bool_or(F.col("toxic").cast("int") == 1).alias("verdict")
    )


def _estimate_prior(docs: DataFrame, labels: DataFrame) -> float:
    """Return the toxic fraction of labelled documents, with Laplace smoothing to avoid 0 and 1."""
    labelled = _aggregate_labels(labels).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    n_toxic, n_labelled = labelled.agg(
        F.count_if("verdict"), F.count("verdict")
    ).first()
    return (n_toxic + 1) / (n_labelled + 2)


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Sample training texts, flagging each as confirmed `toxic`, sampled as `unlabelled`, or both.

    Texts are deduplicated by minimum shingle hash (MinHash); otherwise the words of a heavily
    duplicated example would appear predictive.
    """
    doc_labels = (
        docs.select("doc_id")
        .dropna()
        .distinct()
        .join(_aggregate_labels(labels), "doc_id", "left")
    )

    def sample_ids(source: DataFrame, size: int, is_unlabelled: bool) -> DataFrame:
        sampled_ids = source.orderBy(
            F.xxhash64("doc_id", F.lit(is_unlabelled)), "doc_id"
        ).limit(size)
        return sampled_ids.withColumn("unlabelled", F.lit(is_unlabelled))

    @F.arrow_udf("long")
    def compute_minhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_string_slices(batches):
            words = WordBatch(texts)
            min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
            starts, hashes = words.ngrams(3, keep_short=True)
            np.minimum.at(min_hashes, words.owners[starts], hashes.view(np.int64))
            yield pa.array(min_hashes)

    sampled_ids = sample_ids(doc_labels.filter("verdict"), settings.max_toxic, False)
    sampled_ids = sampled_ids.union(
        sample_ids(doc_labels, settings.max_unlabelled, True)
    )
    is_toxic = F.coalesce("verdict", F.lit(False))
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_ids), "doc_id")
        .withColumns({"shingle": compute_minhash("text"), "toxic": is_toxic})
        .groupBy("shingle", "toxic")
        .agg(F.min("text").alias("text"), F.bool_or("unlabelled").alias("unlabelled"))
    )


def _select_features(
    sample: DataFrame, n_toxic: int, n_unlabelled: int, max_features: int
) -> np.ndarray:
    """Select the hash slots most overrepresented in toxic versus unlabelled texts, by z-score."""

    def list_slots(batch: pa.RecordBatch) -> dict:
        text_indices, slots = _hash_features(WordBatch(decode_strings(batch["text"])))
        cell_keys = sorted_distinct(text_indices << _SLOT_BITS | slots)
        offsets = np.searchsorted(cell_keys >> _SLOT_BITS, np.arange(len(batch) + 1))
        slot_lists = to_list_array(
            offsets, (cell_keys % (1 << _SLOT_BITS)).astype(np.int32)
        )
        return {
            "toxic": batch["toxic"],
            "unlabelled": batch["unlabelled"],
            "slots": slot_lists,
        }

    toxic_count = F.count_if("toxic")
    unlabelled_count = F.count_if("unlabelled")
    z_score = (toxic_count / n_toxic - unlabelled_count / n_unlabelled) / F.sqrt(
        (toxic_count + unlabelled_count) / (n_toxic * n_unlabelled)
    )
    top_features = (
        map_texts(
            sample, list_slots, "toxic boolean, unlabelled boolean, slots array<int>"
        )
        .select("toxic", "unlabelled", F.explode("slots").alias("slot"))
        .groupBy("slot")
        .agg(toxic_count.alias("examples"), z_score.alias("z"))
        .filter((F.col("examples") >= 2) & (F.col("z") >= 2))
        .orderBy(F.desc("z"), "slot")
        .limit(max_features)
    )
    return np.array([row.slot for row in top_features.collect()], np.int64)


def _build_feature_matrix(
    sample: DataFrame, slots: np.ndarray
) -> tuple[DensityMatrix, np.ndarray, np.ndarray]:
    """Return the sample's density matrix and toxic and unlabelled masks, in deterministic order."""

    @F.arrow_udf("struct<features: array<int>, values: array<float>>")
    def vectorize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = FeatureIndex(slots)
        for texts in iter_string_slices(batches):
            matrix = index.densities(texts)
            offsets = np.searchsorted(matrix.rows, np.arange(len(texts) + 1))
            features = to_list_array(offsets, matrix.features.astype(np.int32))
            values = to_list_array(offsets, matrix.values.astype(np.float32))
            yield pa.StructArray.from_arrays([features, values], ["features", "values"])

    vectorized = sample.withColumn("row", vectorize("text"))
    table = vectorized.select("shingle", "toxic", "unlabelled", "row.*").toArrow()
    table = table.sort_by([("shingle", "ascending"), ("toxic", "ascending")])
    features = table["features"].combine_chunks()
    values = table["values"].combine_chunks()
    densities = DensityMatrix(
        parent_indices(features.value_lengths().to_numpy()),
        features.flatten().to_numpy().astype(np.intp),
        values.flatten().to_numpy(),
        (len(table), len(slots)),
    )
    return densities, table["toxic"].to_numpy(), table["unlabelled"].to_numpy()
