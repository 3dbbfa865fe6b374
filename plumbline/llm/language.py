"""Language identification: calibrated sparse logistic regression on TF-IDF character n-grams."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.llm.arrays import (
    normalise_code_points,
    list_column,
    sizes_to_offsets,
    iter_row_slices,
    run_offsets,
)
from plumbline.llm.ftrl import Example, Ftrl, fit_temperature, softmax
from plumbline.llm.sampling import balanced_sample
from plumbline.llm.tasks import broadcast_with_class
from plumbline.runtime import get_parallelism

UNDETERMINED = "und"
MIN_CONFIDENCE = 0.5
MIN_ALPHABET_COVERAGE = 0.5
# A language's rarest letters, up to this cumulative fraction, are treated as noise from other scripts.
RARE_LETTER_FRACTION = 0.01
MAX_EXAMPLES = 5_000
# Every nth example is held out from training for calibration.
CALIBRATION_STRIDE = 5
# Each n-gram length up to LONGEST_GRAM is hashed into a separate feature range.
LONGEST_GRAM, GRAM_BITS = 3, 18
N_FEATURES = LONGEST_GRAM << GRAM_BITS
NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. ``weights`` has one row per entry in ``features``, the n-grams with a non-zero weight.

    ``alphabet`` holds the feature indices of the letters used by the training languages.
    """

    languages: list[str]
    idf: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    temperature: float
    alphabet: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        max_examples: int = MAX_EXAMPLES,
        learner: Ftrl = Ftrl(),
    ) -> LanguageModel:
        """Train on the rows with a non-null ``lang`` and at least one letter in ``text``.

        Document frequencies are computed over all such rows. The weights and temperature are fitted on at
        most ``max_examples`` full texts, balanced across languages to avoid bias towards any of them.
        """
        labelled = docs.filter(
            F.col("lang").isNotNull() & _has_letter(F.col("text"))
        ).select("lang", "text")
        idf = _compute_idf(labelled)
        languages, examples = _collect_examples(
            balanced_sample(labelled, "lang", F.col("text"), max_examples), idf
        )
        seen = np.zeros(N_FEATURES, bool)
        for example in examples:
            seen[example.features] = True
        compact_index = np.cumsum(seen, dtype=np.int32) - 1
        training, holdout = _split_holdout(
            [row._replace(features=compact_index[row.features]) for row in examples]
        )
        weights = learner.fit(training, seen.sum(), len(languages))
        logits = np.array(
            [row.values @ weights[row.features] for row in holdout], float
        )
        temperature = fit_temperature(logits, np.array([row.label for row in holdout]))
        nonzero = weights.any(axis=1)
        return cls(
            languages,
            idf,
            np.flatnonzero(seen)[nonzero],
            weights[nonzero],
            temperature,
            _fit_alphabet(examples),
        )

    def identify(self, text: Column) -> Column:
        """Return a struct of the predicted ``lang`` for the full text, its calibrated ``score``, and ``familiar``.

        The score is a probability over the training languages. ``familiar`` is the alphabet coverage: the fraction
        of the text's letters in the model's alphabet, which indicates whether any of those languages can apply.

        Returns ``und`` with score 0 if the text is null or has no letters, or if the model had no
        training data. Ties between languages are broken alphabetically.
        """
        broadcast_model = broadcast_with_class(self)

        @F.arrow_udf("struct<lang: string, score: double, familiar: double>")
        def predict(texts: pa.Array) -> pa.Array:
            model = broadcast_model.value
            if not model.languages:
                return pa.array(
                    [{"lang": UNDETERMINED, "score": 0.0, "familiar": 0.0}] * len(texts)
                )
            logits, coverage = model.evidence(texts)
            probs = softmax(logits / model.temperature)
            predictions = pa.array(model.languages).take(probs.argmax(axis=1))
            return pa.StructArray.from_arrays(
                [predictions, probs.max(axis=1), coverage],
                ["lang", "score", "familiar"],
            )

        unknown = F.struct(
            F.lit(UNDETERMINED).alias("lang"),
            F.lit(0.0).alias("score"),
            F.lit(0.0).alias("familiar"),
        )
        return F.when(_has_letter(text), predict(text)).otherwise(unknown)

    def evidence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return uncalibrated logits of shape ``(n_texts, n_languages)`` and each text's alphabet coverage."""
        feature_to_row = np.full(N_FEATURES, len(self.features), np.int32)
        feature_to_row[self.features] = np.arange(len(self.features))
        weights_by_language = np.pad(self.weights, ((0, 1), (0, 0))).T.copy()
        logits = np.zeros((len(texts), len(self.languages)))
        coverage = np.zeros(len(texts))
        for row_slice in iter_row_slices(texts):
            rows, features, counts = _count_ngrams(texts[row_slice])
            values = _tfidf(rows, features, counts, self.idf)
            weight_rows = feature_to_row[features]
            for language, weights in enumerate(weights_by_language):
                logits[row_slice, language] = np.bincount(
                    rows,
                    values * weights[weight_rows],
                    row_slice.stop - row_slice.start,
                )
            letters = np.flatnonzero(_is_letter(features))
            known = letters[np.isin(features[letters], self.alphabet)]
            n_known, n_letters = (
                np.bincount(rows[idx], counts[idx], row_slice.stop - row_slice.start)
                for idx in (known, letters)
            )
            coverage[row_slice] = n_known / np.maximum(n_letters, 1)
        return logits, coverage


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for every row, regardless of its id, using only the text."""
    prediction = model.identify(docs["text"])
    return docs.select(
        "doc_id",
        prediction["lang"].alias("lang_pred"),
        prediction["score"].alias("score"),
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_confidence: float = MIN_CONFIDENCE,
    min_alphabet_coverage: float = MIN_ALPHABET_COVERAGE,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows confidently classified as one of ``languages`` (default: any training language), with all columns.

    Drops texts with no letters and texts with less than ``min_alphabet_coverage`` of their letters in the model's
    alphabet. A model with no training data drops only texts with no letters, unless ``languages`` is given.
    """
    if not model.languages and languages is None:
        return docs.filter(_has_letter(docs["text"]))
    prediction = model.identify(docs["text"])
    allowed_languages = model.languages if languages is None else languages
    is_confident = (prediction["score"] >= min_confidence) & (
        prediction["familiar"] >= min_alphabet_coverage
    )
    return docs.filter(prediction["lang"].isin(*allowed_languages) & is_confident)


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, feature index and count of each n-gram. Runs of non-letters collapse to one separator."""
    code_points, offsets = normalise_code_points(texts, "LM")
    keep_mask = (code_points > 0) | (np.roll(code_points, 1) > 0)
    keep_mask[offsets[:-1]] = True
    code_points = code_points[keep_mask]
    row_prefixes = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << GRAM_BITS, np.diff(offsets)
    )[keep_mask]
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    results = []
    for step in range(LONGEST_GRAM):
        hashes = (
            hashes[:-1] ^ hashes[:-1] >> 15 ^ code_points[step:]
        ) * NGRAM_HASH_MULTIPLIER
        in_same_row = row_prefixes[: len(hashes)] == row_prefixes[step:]
        packed_keys = np.sort(
            (row_prefixes[step:] | hashes >> 32 - GRAM_BITS)[in_same_row]
        )
        runs = run_offsets(packed_keys)
        rows, buckets = np.divmod(
            packed_keys[runs[:-1]].astype(np.int64), 1 << GRAM_BITS
        )
        results.append((rows, buckets + (step << GRAM_BITS), np.diff(runs)))
    return tuple(map(np.concatenate, zip(*results)))


def _is_letter(features: np.ndarray) -> np.ndarray:
    """Return a mask of single-letter features. Unigrams occupy the first range, where 0 is the separator."""
    return (features > 0) & (features < 1 << GRAM_BITS)


def _fit_alphabet(examples: list[Example]) -> np.ndarray:
    alphabet = np.empty(0, np.int64)
    for label in {row.label for row in examples}:
        occurrences = np.concatenate(
            [
                row.features[_is_letter(row.features)]
                for row in examples
                if row.label == label
            ]
        )
        letters, counts = np.unique(occurrences, return_counts=True)
        order = np.argsort(counts, stable=True)
        alphabet = np.union1d(
            alphabet,
            letters[order][
                counts[order].cumsum() > RARE_LETTER_FRACTION * len(occurrences)
            ],
        )
    return alphabet


def _tfidf(
    rows: np.ndarray, features: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    """Compute TF-IDF values with sublinear term frequency and L2-normalised rows."""
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return values / np.sqrt(np.bincount(rows, values**2), dtype=np.float32)[rows]


def _compute_idf(docs: DataFrame) -> np.ndarray:
    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The slot after the last feature holds the total document count.
        totals = np.zeros(N_FEATURES + 1, np.int64)
        for batch in batches:
            totals[N_FEATURES] += len(batch)
            for row_slice in iter_row_slices(batch["text"]):
                np.add.at(totals, _count_ngrams(batch["text"][row_slice])[1], 1)
        yield pa.record_batch(
            {"feature": np.flatnonzero(totals), "documents": totals[totals > 0]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_doc_frequencies, "feature long, documents long"
    )
    total_counts = (
        partial_counts.groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    frequencies = np.zeros(N_FEATURES + 1)
    frequencies[total_counts["feature"].to_numpy()] = total_counts[
        "documents"
    ].to_numpy()
    return (
        1 + np.log((1 + frequencies[N_FEATURES]) / (1 + frequencies[:N_FEATURES]))
    ).astype(np.float32)


def _collect_examples(
    sample: DataFrame, idf: np.ndarray
) -> tuple[list[str], list[Example]]:
    broadcast_idf = sample.sparkSession.sparkContext.broadcast(idf)

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_row_slices(batch["text"]):
                rows, features, counts = _count_ngrams(batch["text"][row_slice])
                values = _tfidf(rows, features, counts, broadcast_idf.value)
                order, offsets = np.argsort(rows, stable=True), sizes_to_offsets(
                    np.bincount(rows)
                )
                vectors = [
                    list_column(column[order], offsets)
                    for column in (features.astype(np.int32), values)
                ]
                yield pa.record_batch(
                    [*batch[row_slice].columns[:2], *vectors],
                    ["draw", "lang", "features", "values"],
                )

    texts = sample.select(F.xxhash64("text").alias("draw"), "lang", "text").repartition(
        get_parallelism(sample.sparkSession)
    )
    table = texts.mapInArrow(
        vectorise, "draw long, lang string, features array<int>, values array<float>"
    ).toArrow()
    table = table.sort_by([("draw", "ascending"), ("lang", "ascending")])
    languages = sorted(table["lang"].unique().to_pylist())
    return languages, [
        Example(
            features.values.to_numpy(),
            values.values.to_numpy(),
            languages.index(lang.as_py()),
        )
        for features, values, lang in zip(
            table["features"], table["values"], table["lang"]
        )
    ]


def _split_holdout(examples: list[Example]) -> tuple[list[Example], list[Example]]:
    """Split into training and holdout sets, stratified so that a language with one example is still trained on."""
    training, holdout, label_counts = [], [], {}
    for example in examples:
        label_counts[example.label] = label_counts.get(example.label, 0) + 1
        (
            training if label_counts[example.label] % CALIBRATION_STRIDE else holdout
        ).append(example)
    return training, holdout
