"""Sentence embeddings from a supplied table of WordPiece vectors, using only joins and aggregations.

Each distinct word is tokenised once, by greedy longest match (Wu et al., 2016). A text's
embedding is the mean of its token vectors. The vocabulary table may be of any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.operators.groups import SkewJoinLookup

UNKNOWN_PIECE = "[UNK]"
CONTINUATION_PREFIX = "##"


def encode_texts(texts_df: DataFrame, vocab_df: DataFrame) -> DataFrame:
    """Return ``id``, ``n_tokens`` and ``embedding`` for each full ``text``, whose words are separated by single spaces.

    ``vocab_df`` has ``piece`` and ``vector`` columns. A word that cannot be tokenised counts as one unknown token.
    Texts with no words are omitted.
    """
    unknown_count = F.count_if(F.col("piece") == UNKNOWN_PIECE)
    max_length, n_dims, n_unknown = vocab_df.agg(
        F.max(F.length("piece")), F.max(F.size("vector")), unknown_count
    ).first()
    if not n_unknown:
        raise ValueError(f"The encoder has no piece {UNKNOWN_PIECE}.")
    vocab = SkewJoinLookup(vocab_df.select("piece", "vector"))
    words_df = texts_df.select(
        "id", F.explode(F.split("text", " ")).alias("word")
    ).filter("word != ''")
    pieces_df = SkewJoinLookup(
        split_into_wordpieces(words_df.select("word").distinct(), vocab, max_length)
    ).join(words_df, ["word"])
    tokens_df = vocab.join(
        pieces_df.select("id", F.explode("pieces").alias("piece")), ["piece"]
    )
    mean_vector = F.array(*(F.avg(F.get("vector", i)) for i in range(n_dims)))
    return tokens_df.groupBy("id").agg(
        F.count("*").alias("n_tokens"), mean_vector.alias("embedding")
    )


def split_into_wordpieces(
    words_df: DataFrame, vocab: SkewJoinLookup, max_length: int
) -> DataFrame:
    """Tokenise each distinct ``word`` into ``pieces``. No piece in ``vocab`` may be longer than ``max_length``."""
    candidates_df = (
        words_df.selectExpr("word", "explode(sequence(1, length(word))) AS start")
        .selectExpr(
            "*",
            f"explode(sequence(1, least({max_length}, length(word) - start + 1))) AS size",
        )
        .selectExpr(
            "*",
            f"concat(IF(start = 1, '', '{CONTINUATION_PREFIX}'), substring(word, start, size)) AS piece",
        )
    )
    matches_df = (
        vocab.join(candidates_df, ["piece"], "left_semi")
        .groupBy("word", "start")
        .agg(F.max(F.struct("size", "piece")).alias("step"))
        .groupBy("word")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("start", "step"))).alias("steps")
        )
    )
    return words_df.join(matches_df, "word", "left").select(
        "word", _greedy_longest_match(F.length("word"), F.col("steps")).alias("pieces")
    )


def _greedy_longest_match(word_length: Column, matches: Column) -> Column:
    """Take the longest matches from left to right; return the unknown token unless they cover the whole word."""

    def advance(acc: Column, start: Column) -> Column:
        match = F.try_element_at(matches, start)
        pieces = F.array_append(acc["pieces"], match["piece"])
        next_acc = F.struct((start + match["size"]).alias("at"), pieces.alias("pieces"))
        return F.when(acc["at"] == start, next_acc).otherwise(acc)

    def finish(acc: Column) -> Column:
        return F.when(acc["at"] > word_length, acc["pieces"]).otherwise(
            F.lit([UNKNOWN_PIECE])
        )

    initial_acc = F.expr(
        "named_struct('at', 1, 'pieces', CAST(array() AS array<string>))"
    )
    return F.aggregate(F.sequence(F.lit(1), word_length), initial_acc, advance, finish)
