"""Social posts: text features, search and moderation."""

from plumbline.plans.posts.corpus import (
    post_char_grid,
    post_class_balance,
    post_clean_text,
    post_csv_round_trip,
    post_engagement_box,
    post_missing_values,
    post_sentence_encode,
    post_svd_embeddings,
    post_tfidf_weights,
    post_top_categories,
)
from plumbline.plans.posts.monitoring import post_segment_monitoring_job
from plumbline.plans.posts.search import (
    post_keyword_search,
    post_latent_search,
    post_neighbours_approx,
    post_search_job,
    post_semantic_search,
)

__all__ = [
    "post_char_grid",
    "post_class_balance",
    "post_clean_text",
    "post_csv_round_trip",
    "post_engagement_box",
    "post_keyword_search",
    "post_latent_search",
    "post_missing_values",
    "post_neighbours_approx",
    "post_search_job",
    "post_segment_monitoring_job",
    "post_semantic_search",
    "post_sentence_encode",
    "post_svd_embeddings",
    "post_tfidf_weights",
    "post_top_categories",
]
