"""TF-IDF with a bounded vocabulary. Fitting takes one shuffle; transforming takes none."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from plumbline.functions.columns import constant_array
from plumbline.functions.text import tokenize
from plumbline.runtime import create_local_df


@dataclass(frozen=True)
class Vocabulary:
    """Fitted vocabulary terms and their smoothed inverse document frequencies.

    If ``pairs`` is set, the terms include space-separated bigrams. If ``sublinear`` is set, a
    term frequency of n is scaled to ``1 + ln(n)``.
    """

    terms: Sequence[str]
    idf: Sequence[float]
    pairs: bool
    sublinear: bool

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        text_col: str,
        vocab_size: int,
        *,
        pairs: bool,
        sublinear: bool,
    ) -> Vocabulary:
        """Fit a vocabulary of the ``vocab_size`` most frequent terms, breaking ties lexicographically."""
        # Concatenate each document's distinct terms with its full term list, so one aggregation gives both document
        # and term frequencies. An empty-string sentinel is added once per document to count the documents.
        term_counts = (
            _add_terms_column(documents.select(text_col), text_col, pairs)
            .selectExpr("_terms", "array_union(array(''), _terms) AS _distinct")
            .selectExpr(
                "size(_distinct) AS _firsts", "concat(_distinct, _terms) AS _listed"
            )
            .selectExpr("_firsts", "posexplode_outer(_listed) AS (_place, term)")
            .groupBy("term")
            .agg(
                F.expr("count_if(_place < _firsts) AS documents"),
                F.expr("count_if(_place >= _firsts) AS occurrences"),
            )
        )
        top_terms = (
            term_counts.orderBy(F.col("term") != "", F.desc("occurrences"), "term")
            .limit(vocab_size + 1)
            .toArrow()
        )
        doc_freqs = top_terms["documents"].to_pylist()
        idf = [
            math.log((1 + doc_freqs[0]) / (1 + doc_freq)) + 1
            for doc_freq in doc_freqs[1:]
        ]
        return cls(top_terms["term"].to_pylist()[1:], idf, pairs, sublinear)

    @classmethod
    def from_frame(cls, vocab_df: DataFrame) -> Vocabulary:
        """Load a vocabulary from a DataFrame produced by :meth:`to_frame`."""
        columns = vocab_df.toArrow().sort_by("term_no").to_pydict()
        return cls(
            columns["term"],
            columns["idf"],
            any(columns["pairs"]),
            any(columns["sublinear"]),
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per term, so the vocabulary can be saved and applied to new documents."""
        rows = (
            (term_no, *entry, self.pairs, self.sublinear)
            for term_no, entry in enumerate(zip(self.terms, self.idf))
        )
        return create_local_df(
            spark,
            rows,
            "term_no int, term string, idf double, pairs boolean, sublinear boolean",
        )

    def weigh(self, documents: DataFrame, text_col: str) -> DataFrame:
        """Add the parallel arrays ``term_nos``, ``counts`` and ``weights`` (L2-normalized TF-IDF)."""
        vectorized_df = self._counter(documents.sparkSession).transform(
            _add_terms_column(documents, text_col, self.pairs)
        )
        idf = constant_array(self.idf, "double")

        def compute_tfidf(term_no: Column, count: Column) -> Column:
            return (1 + F.log(count) if self.sublinear else count) * F.get(idf, term_no)

        l2_norm_sql = (
            "sqrt(aggregate(_raw, 0D, (total, weight) -> total + weight * weight))"
        )
        return (
            vectorized_df.withColumn("_sparse", F.unwrap_udt("_counted"))
            .selectExpr("*", "_sparse.indices AS term_nos", "_sparse.values AS counts")
            .withColumn("_raw", F.zip_with("term_nos", "counts", compute_tfidf))
            .withColumn(
                "weights",
                F.expr(
                    f"zip_with(_raw, array_repeat({l2_norm_sql}, size(_raw)), (a, b) -> a / b)"
                ),
            )
            .select(*documents.columns, "term_nos", "counts", "weights")
        )

    def term_rows(self, documents: DataFrame, text_col: str) -> DataFrame:
        """Explode :meth:`weigh` to one row per document and term: ``term_no``, ``term``, ``n`` and ``weight``."""
        explode_sql = (
            "inline(arrays_zip(term_nos, counts, weights)) AS (term_no, n, weight)"
        )
        exploded_df = self.weigh(documents, text_col).select(
            *documents.drop(text_col).columns, F.expr(explode_sql)
        )
        term = F.get(constant_array(self.terms, "string"), "term_no")
        return exploded_df.withColumns({"n": F.expr("bigint(n)"), "term": term})

    def sparse_vector(self) -> Column:
        """Build an MLlib sparse vector from the :meth:`weigh` columns. JSON is the only way to do this in the JVM."""
        struct_sql = f"named_struct('type', 0, 'size', {max(len(self.terms), 1)}, 'indices', term_nos, 'values', weights)"
        vector_json = F.expr(f"to_json(named_struct('v', {struct_sql}))")
        return F.from_json(vector_json, StructType([StructField("v", VectorUDT())]))[
            "v"
        ]

    def _counter(self, spark: SparkSession) -> CountVectorizerModel:
        # Avoid CountVectorizerModel.from_vocabulary, which makes one JVM call per term.
        java_terms = spark._jvm.java.util.regex.Pattern.compile("\n").split(
            "\n".join(self.terms)
        )
        model = CountVectorizerModel(
            spark._jvm.org.apache.spark.ml.feature.CountVectorizerModel(java_terms)
        )
        return model.setInputCol("_terms").setOutputCol("_counted")


def _add_terms_column(documents: DataFrame, text_col: str, pairs: bool) -> DataFrame:
    bigrams_sql = "array_compact(zip_with(_tokens, slice(_tokens, 2, size(_tokens)), (a, b) -> concat(a, ' ', b)))"
    terms_sql = f"concat(_tokens, {bigrams_sql})" if pairs else "_tokens"
    return documents.withColumn("_tokens", tokenize(text_col)).withColumn(
        "_terms", F.expr(terms_sql)
    )
