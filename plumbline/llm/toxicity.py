"""Toxicity scoring with a classifier chain (Read et al., 2011) of sparse bag-of-words logistic models.

Categories are predicted in sequence, and each model uses the probabilities of the preceding categories
as extra features. During training these are out-of-fold predictions, so each model learns how reliable
its predecessors are on unseen texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.llm.arrays import (
    dense_ranks,
    list_column,
    sizes_to_offsets,
    iter_row_slices,
    whole,
    hash_words,
)
from plumbline.llm.sampling import balanced_sample
from plumbline.llm.tasks import broadcast_with_class
from plumbline.runtime import materialize

OVERALL_CATEGORY = "toxic"
THRESHOLD = 0.5
MAX_EXAMPLES = 12_000
FOLDS = 5
# Maximum word features per model; the words most strongly associated with its category are selected.
MAX_WORDS = 400
# A word is strongly associated if its likelihood ratio exceeds the vocabulary's chance level by this factor.
STRONG_ASSOCIATION_THRESHOLD = 100
L2_PENALTY = 0.1
NEWTON_STEPS, NEWTON_TOLERANCE = 50, 1e-6

# Common English words used to assign categories to texts already labelled toxic.
SEED_WORDS = {
    "insult": (
        "idiot",
        "moron",
        "stupid",
        "dumb",
        "fool",
        "imbecile",
        "clown",
        "loser",
        "jerk",
    ),
    "contempt": (
        "worthless",
        "pathetic",
        "disgusting",
        "useless",
        "trash",
        "garbage",
        "scum",
        "filth",
        "vermin",
    ),
    "profanity": ("damn", "crap", "shit", "fuck", "fucking", "bastard", "asshole"),
    "threat": ("kill", "murder", "shoot", "stab", "strangle", "hurt"),
}


@dataclass(frozen=True)
class WordSets:
    """Sparse binary document-term matrix: entry ``i`` means text ``rows[i]`` contains ``vocabulary[words[i]]``."""

    size: int
    vocabulary: np.ndarray
    rows: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordSets:
        """Build word sets from ``texts``, with entries in row order."""
        hashes, offsets = hash_words(texts)
        vocabulary, word_indices = dense_ranks(hashes)
        row_word_pairs = np.unique(
            np.repeat(np.arange(len(texts)) << 32, np.diff(offsets)) | word_indices,
            return_counts=True,
        )[0]
        return cls(
            len(texts), vocabulary, row_word_pairs >> 32, row_word_pairs & 0xFFFFFFFF
        )

    def indicators(self, hashes: np.ndarray) -> np.ndarray:
        """Return a 0/1 word presence matrix of shape (texts, hashes). ``hashes`` must be sorted ascending."""
        columns = np.searchsorted(hashes, self.vocabulary)
        is_selected = (np.append(hashes, np.uint64(0))[columns] == self.vocabulary) & (
            columns < len(hashes)
        )
        selected_entries = np.flatnonzero(is_selected[self.words])
        matrix = np.zeros((self.size, len(hashes)))
        matrix[self.rows[selected_entries], columns[self.words[selected_entries]]] = 1
        return matrix


@dataclass(frozen=True)
class CategoryClassifier:
    """One model in the chain. ``weights`` holds a coefficient per word and preceding category, then the intercept."""

    words: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        word_sets: WordSets,
        previous_probs: np.ndarray,
        labels: np.ndarray,
        train_mask: np.ndarray,
    ) -> CategoryClassifier:
        """Select word features and fit their weights, using only the rows in ``train_mask``.

        The penalty shrinks the weights of strongly associated words towards their mean instead of zero, so a
        word seen only alongside other abusive words in training still contributes when it appears alone.
        """
        words, strong_indices = _select_predictive_words(word_sets, labels, train_mask)
        features = _build_design_matrix(word_sets, words, previous_probs)[train_mask]
        targets = labels[train_mask]
        if not targets.any():
            return cls(words, np.append(np.zeros(features.shape[1] - 1), -np.inf))
        penalty = L2_PENALTY * np.eye(features.shape[1])
        penalty[np.ix_(strong_indices, strong_indices)] -= L2_PENALTY / (
            len(strong_indices) + 1
        )
        return cls(words, fit_logistic_weights(features, targets, penalty))

    def predict(self, word_sets: WordSets, previous_probs: np.ndarray) -> np.ndarray:
        """Predict this category's probability for each text, given the preceding categories' probabilities."""
        return _sigmoid(
            _build_design_matrix(word_sets, self.words, previous_probs)[:, :-1]
            @ self.weights[:-1]
            + self.weights[-1]
        )


@dataclass(frozen=True)
class ClassifierChain:
    """Classifiers keyed by category, in prediction order."""

    links: dict[str, CategoryClassifier]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        categories: Sequence[str],
        *,
        max_examples: int = MAX_EXAMPLES,
    ) -> ClassifierChain:
        """Fit the chain on ``text`` and one 0/1 label column per category.

        Samples at most ``max_examples`` untruncated texts, balanced on the last category. Labels other than
        0 or 1 are treated as missing and exclude the row from that category's fit. Identical texts share a
        fold. A category with no positive examples gets probability 0.
        """
        label_cols = [
            F.when(F.col(name).isin(0, 1), F.col(name).cast("int")).alias(name)
            for name in categories
        ]
        sample = balanced_sample(
            examples.select("text", *label_cols),
            categories[-1],
            F.col("text"),
            max_examples,
        )
        word_sets, folds, labels = _collect_training_data(sample, categories)
        classifiers = {}
        previous_probs = np.empty((word_sets.size, 0))
        for name, targets in zip(categories, labels):
            train_mask = targets >= 0
            classifiers[name] = CategoryClassifier.fit(
                word_sets, previous_probs, targets, train_mask
            )
            if name != categories[-1]:
                previous_probs = np.column_stack(
                    [
                        previous_probs,
                        predict_out_of_fold(word_sets, previous_probs, targets, folds),
                    ]
                )
        return cls(classifiers)

    def probabilities(self, text: Column) -> Column:
        """Return an array column of category probabilities in chain order. Null text is treated as empty."""
        broadcast_chain = broadcast_with_class(self)

        @F.arrow_udf("array<double>")
        def predict(texts: pa.Array) -> pa.Array:
            probs = np.concatenate(
                [
                    broadcast_chain.value.predict(WordSets.of(texts[row_slice]))
                    for row_slice in iter_row_slices(texts)
                ]
            )
            return list_column(
                probs.ravel(), np.arange(len(texts) + 1) * probs.shape[1]
            )

        return predict(text)

    def predict(self, word_sets: WordSets) -> np.ndarray:
        """Return a probability matrix of shape (texts, categories)."""
        probs = np.empty((word_sets.size, 0))
        for classifier in self.links.values():
            probs = np.column_stack([probs, classifier.predict(word_sets, probs)])
        return probs


def fit_logistic_weights(
    features: np.ndarray, targets: np.ndarray, penalty: np.ndarray
) -> np.ndarray:
    """Fit logistic regression with a quadratic penalty using Newton's method.

    Each step is halved until it lowers the loss, as full steps overshoot and diverge on nearly separable classes.
    """

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, (1 - 2 * targets) * (features @ weights)).sum()
            + weights @ penalty @ weights / 2
        )

    weights = np.zeros(features.shape[1])
    for _ in range(NEWTON_STEPS):
        probs = _sigmoid(features @ weights)
        current_loss = loss(weights)
        hessian = (features.T * (probs * (1 - probs))) @ features + penalty
        step = np.linalg.solve(
            hessian, features.T @ (probs - targets) + penalty @ weights
        )
        while (
            np.abs(step).max() >= NEWTON_TOLERANCE
            and loss(weights - step) > current_loss
        ):
            step /= 2
        weights -= step
        if np.abs(step).max() < NEWTON_TOLERANCE:
            break
    return weights


def predict_out_of_fold(
    word_sets: WordSets,
    previous_probs: np.ndarray,
    labels: np.ndarray,
    folds: np.ndarray,
) -> np.ndarray:
    """Predict each row's probability with a model fitted on the other folds. A label of -1 means missing."""
    probs = np.empty(word_sets.size)
    for fold in np.unique(folds):
        classifier = CategoryClassifier.fit(
            word_sets, previous_probs, labels, (labels >= 0) & (folds != fold)
        )
        probs[folds == fold] = classifier.predict(word_sets, previous_probs)[
            folds == fold
        ]
    return probs


def fit_on_overall_label(
    docs: DataFrame,
    labels: DataFrame,
    *,
    seed_words: Mapping[str, Sequence[str]] = SEED_WORDS,
    max_examples: int = MAX_EXAMPLES,
) -> ClassifierChain:
    """Fit a classifier chain when the only annotation is a binary ``toxic`` label per ``doc_id``.

    A toxic text belongs to a category if it contains one of that category's seed words. The last model
    predicts the annotated label, so the chain also learns abuse that the seed words miss. At most
    ``max_examples`` labelled documents are read. Conflicting labels resolve to toxic; null ids match nothing.
    """
    doc_labels = (
        labels.filter(F.col(OVERALL_CATEGORY).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(OVERALL_CATEGORY).alias(OVERALL_CATEGORY))
    )
    sampled_labels = F.broadcast(
        balanced_sample(doc_labels, OVERALL_CATEGORY, F.col("doc_id"), max_examples)
    )
    weak_label_cols = [
        (
            (F.col(OVERALL_CATEGORY) == 1)
            & F.col("text").rlike(rf"(?iU)\b(?:{'|'.join(words)})\b")
        )
        .cast("int")
        .alias(name)
        for name, words in seed_words.items()
    ]
    examples = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .select("text", *weak_label_cols, OVERALL_CATEGORY)
    )
    return ClassifierChain.fit(
        materialize(examples),
        [*seed_words, OVERALL_CATEGORY],
        max_examples=max_examples,
    )


def score_toxicity(
    docs: DataFrame, chain: ClassifierChain, *, threshold: float = THRESHOLD
) -> DataFrame:
    """Score each input row, returning ``doc_id``, ``is_toxic`` and one ``p_<category>`` column per category.

    ``is_toxic`` is true when the last category's probability is at least ``threshold``. Each text is scored
    independently and in full, so null and duplicate ids pass through. Other columns are ignored.
    """
    scored = docs.select("doc_id", chain.probabilities(docs["text"]).alias("chances"))
    prob_cols = [
        F.col("chances")[i].alias(f"p_{name}") for i, name in enumerate(chain.links)
    ]
    return scored.select(
        "doc_id",
        (F.element_at("chances", -1) >= threshold).alias("is_toxic"),
        *prob_cols,
    )


def _collect_training_data(
    sample: DataFrame, categories: Sequence[str]
) -> tuple[WordSets, np.ndarray, list[np.ndarray]]:
    """Collect the sample's word sets, folds and labels.

    Texts are tokenised on the executors, so the driver receives word hashes rather than raw text.
    """

    @F.arrow_udf("array<long>")
    def distinct_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_row_slices(texts):
                word_sets = WordSets.of(texts[row_slice])
                offsets = sizes_to_offsets(
                    np.bincount(word_sets.rows, minlength=word_sets.size)
                )
                yield list_column(
                    word_sets.vocabulary[word_sets.words].view(np.int64), offsets
                )

    fold_col = F.pmod(F.xxhash64("text"), F.lit(FOLDS))
    label_cols = [F.coalesce(name, F.lit(-1)) for name in categories]
    n_partitions = sample.sparkSession.sparkContext.defaultParallelism
    word_hashes, *fold_and_labels = map(
        whole,
        sample.repartition(n_partitions)
        .select(distinct_words("text"), fold_col, *label_cols)
        .toArrow(),
    )
    vocabulary, word_indices = dense_ranks(
        word_hashes.flatten().to_numpy().view(np.uint64)
    )
    row_indices = np.repeat(
        np.arange(len(word_hashes), dtype=np.int32), word_hashes.value_lengths()
    )
    folds, *targets = (column.to_numpy() for column in fold_and_labels)
    return (
        WordSets(len(word_hashes), vocabulary, row_indices, word_indices),
        folds,
        targets,
    )


def _select_predictive_words(
    word_sets: WordSets, labels: np.ndarray, train_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select words that are significantly more frequent in positive rows.

    Returns their hashes and the indices of the strongly associated words among them.
    """
    class_masks = [train_mask & (labels == label) for label in (1, 0)]
    class_counts = np.array([[mask.sum()] for mask in class_masks])
    doc_freqs = np.array(
        [
            np.bincount(
                word_sets.words[mask[word_sets.rows]],
                minlength=len(word_sets.vocabulary),
            )
            for mask in class_masks
        ]
    )
    candidates = np.flatnonzero(
        doc_freqs[0] * class_counts[1] > doc_freqs[1] * class_counts[0]
    )
    observed = np.array(
        [doc_freqs[:, candidates], class_counts - doc_freqs[:, candidates]]
    )
    expected = (
        observed.sum(axis=1, keepdims=True) * class_counts / max(class_counts.sum(), 1)
    )
    ratios = np.divide(
        observed, expected, out=np.ones(observed.shape), where=observed > 0
    )
    log_likelihood_ratio = (observed * np.log(ratios)).sum(axis=(0, 1))
    top_indices = np.argsort(-log_likelihood_ratio, stable=True)[:MAX_WORDS]
    adjusted_scores = log_likelihood_ratio - np.log(len(candidates) + 1)
    significant = np.sort(top_indices[adjusted_scores[top_indices] > 0])
    return word_sets.vocabulary[candidates[significant]], np.flatnonzero(
        adjusted_scores[significant] > np.log(STRONG_ASSOCIATION_THRESHOLD)
    )


def _build_design_matrix(
    word_sets: WordSets, words: np.ndarray, previous_probs: np.ndarray
) -> np.ndarray:
    return np.column_stack(
        [word_sets.indicators(words), previous_probs, np.ones(word_sets.size)]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
