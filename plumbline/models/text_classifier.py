"""A logistic regression text classifier on unigram and bigram TF-IDF features."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from plumbline.models.linear import LinearModel, fit_logistic
from plumbline.models.tfidf import Vocabulary
from plumbline.sources.outputs import Outputs

VOCABULARY_SIZE = 10_000


def fit_vocabulary(train_df: DataFrame, text_col: str) -> Vocabulary:
    """Fit the classifier's unigram and bigram vocabulary, with sublinear term frequency scaling."""
    return Vocabulary.fit(
        train_df, text_col, VOCABULARY_SIZE, pairs=True, sublinear=True
    )


@dataclass(frozen=True)
class TextClassifier:
    """A vocabulary and a logistic regression model with one coefficient per term."""

    vocabulary: Vocabulary
    model: LinearModel

    @classmethod
    def fit(cls, train_df: DataFrame, text_col: str) -> TextClassifier:
        """Fit the vocabulary and model on rows with a 0/1 ``label``, using balanced class weights."""
        vocabulary = fit_vocabulary(train_df, text_col)
        features_df = vocabulary.weigh(train_df, text_col).select(
            "label", vocabulary.sparse_vector().alias("features")
        )
        return cls(vocabulary, fit_logistic(features_df))

    @classmethod
    def load(cls, saved: Outputs) -> TextClassifier:
        """Load a classifier written by :meth:`save`."""
        return cls(
            Vocabulary.from_frame(saved.read("vocabulary")),
            LinearModel.from_frame(saved.read("coefficients")),
        )

    def save(self, outputs: Outputs) -> None:
        """Write the ``vocabulary`` and ``coefficients`` tables."""
        spark = outputs.spark
        outputs.write(
            vocabulary=self.vocabulary.to_frame(spark),
            coefficients=self.model.to_frame(spark),
        )

    def score(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add ``score``, the probability of label 1. Requires no shuffle, so it also works on streaming DataFrames."""
        tfidf_df = self.vocabulary.weigh(df, text_col)
        return tfidf_df.select(
            *df.columns, self.model.probability("weights", "term_nos").alias("score")
        )
