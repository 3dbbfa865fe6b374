"""Test text models against dense linear algebra, along with keyword and latent search."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from plumbline.models.latent_space import LatentSpace
from plumbline.models.sentence_encoder import encode_texts
from plumbline.operators.retrieval import keyword_search
from plumbline.plans import posts
from plumbline.runtime import create_local_df
from plumbline.sources.outputs import Outputs
from plumbline.sources.schemas import SEARCH_QUERIES, SOCIAL_POSTS
from tests.support import (
    assert_same_rows,
    auc,
    get_physical_plan,
    collect_sorted_rows,
    write_table,
)


def create_text_df(spark, texts):
    return create_local_df(spark, enumerate(texts), "id bigint, text string")


def test_embeddings_capture_leading_singular_values(spark, tables, tmp_path):
    embeddings_df = posts.post_svd_embeddings(spark, tables, str(tmp_path))
    space = LatentSpace.from_frame(Outputs(spark, str(tmp_path)).read("latent_space"))
    corpus_df = posts.post_clean_text(spark, tables)
    term_weights = space.vocabulary.term_rows(corpus_df, "clean_text").toPandas()
    matrix = (
        term_weights.pivot(index="post_id", columns="term_no", values="weight")
        .fillna(0)
        .to_numpy()
    )
    optimal_energy = np.linalg.eigvalsh(matrix @ matrix.T)[::-1][:128].cumsum()
    squares = np.stack(embeddings_df.toPandas().embedding) ** 2
    assert (
        np.all(squares.sum(axis=0).cumsum() >= 0.95 * optimal_energy)
        and squares.sum(axis=1).max() <= 1 + 1e-9
    )
    assert np.allclose(space.directions.T @ space.directions, np.eye(128))
    assert_same_rows(
        collect_sorted_rows(
            space.embed(corpus_df, "clean_text"), *embeddings_df.columns
        ),
        collect_sorted_rows(embeddings_df),
    )


@pytest.mark.parametrize(
    ("corpus", "terms", "rank"),
    [(["ka lo", "ka lo", "mi nu po", "x"], [2, 2, 3, 0], 2), (["x", ""], [0, 0], 0)],
)
def test_embedding_dimensions_beyond_matrix_rank_are_zero(spark, corpus, terms, rank):
    corpus_df = create_text_df(spark, corpus)
    result = (
        LatentSpace.fit(corpus_df, "text", dimensions=8)
        .embed(corpus_df, "text")
        .toPandas()
        .sort_values("id")
    )
    embeddings = np.stack(result.embedding)
    assert result.n_terms.tolist() == terms and embeddings.shape == (len(corpus), 8)
    assert not embeddings[:, rank:].any() and np.allclose(
        np.linalg.norm(embeddings, axis=1), np.sign(terms)
    )


def test_post_encoding_matches_reference_wordpiece_tokenizer(spark, tables):
    tokens = pd.read_parquet(f"{tables}/encoder_tokens.parquet")
    vocabulary = {token: token_id for token_id, token in enumerate(tokens.piece)}
    tokenizer = Tokenizer(
        models.WordPiece(vocabulary, unk_token="[UNK]", max_input_chars_per_word=10**6)
    )
    tokenizer.pre_tokenizer, vectors = pre_tokenizers.WhitespaceSplit(), np.stack(
        tokens.vector
    ).astype(float)
    token_ids_by_post = {
        post_id: tokenizer.encode(text).ids
        for post_id, text, _ in posts.post_clean_text(spark, tables).collect()
    }
    expected = [
        (post_id, len(token_ids), vectors[token_ids].mean(axis=0).tolist())
        for post_id, token_ids in token_ids_by_post.items()
    ]
    assert_same_rows(
        collect_sorted_rows(posts.post_sentence_encode(spark, tables)), expected
    )


def test_word_maps_to_unk_when_greedy_longest_match_fails(spark):
    vocabulary = zip(["[UNK]", "ka", "kal", "##lo", "##a"], np.eye(5).tolist())
    tokens_df = create_local_df(spark, vocabulary, "piece string, vector array<float>")
    assert collect_sorted_rows(
        encode_texts(
            create_text_df(spark, ["kalo zz", "kalaa ka", "", None]), tokens_df
        )
    ) == [
        (0, 2, [1, 0, 0, 0, 0]),
        (1, 4, [0, 0.25, 0.25, 0, 0.5]),
    ]
    with pytest.raises(ValueError, match="no piece"):
        encode_texts(create_text_df(spark, []), tokens_df.where("piece != '[UNK]'"))


def test_keyword_search_limits_hits_before_shuffle_and_is_independent_of_block_size(
    spark,
):
    rng = np.random.default_rng(0)
    words = ["ka", "lo", "mi", "nu", "po", "ra"]
    queries_df, corpus_df = (
        create_text_df(spark, [" ".join(rng.choice(words, n % 7)) for n in range(size)])
        for size in (70, 200)
    )
    hits_df = keyword_search(queries_df, corpus_df)
    pre_shuffle_plan = get_physical_plan(hits_df).split("- Exchange ")[-1]
    assert (
        "5, Partial" in pre_shuffle_plan
        and "MapInArrow" in pre_shuffle_plan
        and hits_df.count() == 70 * 5
    )
    assert_same_rows(
        collect_sorted_rows(keyword_search(queries_df, corpus_df, block_weights=40)),
        collect_sorted_rows(hits_df),
    )
    assert keyword_search(queries_df, corpus_df.limit(0), block_weights=40).isEmpty()


def test_latent_search_matches_queries_in_post_embedding_space(spark, tmp_path):
    corpus = ["ka lo mi", "nu po", "qu ra", "Po nu!"]
    write_table(
        tmp_path,
        SOCIAL_POSTS,
        [(post_id, text, *[None] * 6) for post_id, text in enumerate(corpus)],
    )
    source = write_table(
        tmp_path,
        SEARCH_QUERIES,
        [(7, "NU, PO", None), (8, "unknown", None), (9, None, None)],
    )
    assert_same_rows(
        collect_sorted_rows(posts.post_latent_search(spark, source)),
        [(7, 1, 1, 1.0), (7, 2, 3, 1.0)],
    )


def test_latent_search_retains_rare_terms_with_few_hash_buckets(spark, tmp_path):
    corpus = [*(f"w{n} w{n}" for n in range(30)), "rarest"]
    write_table(
        tmp_path,
        SOCIAL_POSTS,
        [(post_id, text, *[None] * 6) for post_id, text in enumerate(corpus)],
    )
    hits_df = posts.post_latent_search(
        spark, write_table(tmp_path, SEARCH_QUERIES, [(1, "rarest", None)]), buckets=20
    )
    assert (30,) in collect_sorted_rows(hits_df, "post_id")
