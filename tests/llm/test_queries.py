"""Tests for the queries and the corpus pipeline, using the supplied tables and synthetic cases."""

from __future__ import annotations

import runpy
import subprocess
import sys
import zlib
from hashlib import sha256
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark import TaskContext
from tokenizers import Tokenizer

import corpus_pipeline
from plumbline.llm import queries
from plumbline.llm.ftrl import Ftrl
from plumbline.llm.secret_scan import find_pattern_spans
from plumbline.llm.simhash import near_duplicate_groups
from plumbline.llm.suffix_dedup import remove_repeats
from plumbline.llm.tables import BENCHMARK, DOCUMENTS
from plumbline.llm.tasks import broadcast_with_class
from plumbline.llm.tokens import default_tokenizer_path
from plumbline.operators import groups
from plumbline.sources.outputs import Outputs
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.llm.test_packing import validate_and_get_bin_loads
from tests.llm.test_quality import COUNT_COLUMNS, naive_quality_counts
from tests.llm.test_simhash import naive_simhash
from tests.llm.test_suffix_dedup import naive_substring_dedup
from tests.support import collect_sorted_rows, write_table


def run_query_and_join_documents(query, spark, data_dir):
    docs, labels = (
        pd.read_parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    result = query(spark, data_dir).toPandas()
    assert sorted(result.doc_id) == sorted(docs.doc_id)
    return docs.merge(labels, how="left").merge(result, on="doc_id")


def test_repeated_passages_match_naive_dedup(spark, small_tables):
    docs = pd.read_parquet(f"{small_tables}/documents.parquet").sort_values("doc_id")
    assert collect_sorted_rows(queries.repeated_passages(spark, small_tables)) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped_bytes),
            len(spans),
            sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduped_bytes in naive_substring_dedup(
            list(zip(docs.doc_id, docs.text)), 50
        )
    ]


def test_flags_all_documents_containing_benchmark_items(spark, tables):
    docs = run_query_and_join_documents(queries.benchmark_contamination, spark, tables)
    benchmark = pd.read_parquet(f"{tables}/benchmark.parquet")
    contains_item = docs.text.map(
        lambda text: any(item in text for item in benchmark.text)
    )
    assert (
        contains_item.any()
        and docs.contaminated[contains_item].all()
        and docs.contaminated[~contains_item].mean() < 0.02
    )


def test_language_identification_is_accurate_on_held_out_documents(spark, tables):
    docs = run_query_and_join_documents(queries.document_languages, spark, tables)
    assert docs.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in docs.doc_id
    ]
    assert docs.lang.eq(docs.lang_pred)[docs.held_out].mean() >= 0.99


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    labels = [
        "held" if zlib.crc32(b"%d" % doc_id) % 4 == 2 else "xa" for doc_id in range(40)
    ]
    rows = [
        (doc_id, generate_text(Random(doc_id), 9), label, None, None)
        for doc_id, label in enumerate(labels)
    ]
    predictions_df = queries.document_languages(
        spark, write_table(tmp_path, DOCUMENTS, rows)
    )
    assert set(collect_sorted_rows(predictions_df, "lang_pred")) == {("xa",)}


def test_detects_licence_notices(spark, tables):
    docs = run_query_and_join_documents(queries.document_licences, spark, tables)
    assert (
        docs.licences.map(len)
        .gt(0)
        .equals(docs.text.str.contains("(?i)license|reserved"))
    )


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, tables, tmp_path
):
    labels = pd.read_parquet(f"{tables}/labels.parquet")
    labels[labels.doc_id % 4 > 0].to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{tables}/documents.parquet")
    held_out = (
        queries.document_toxicity(spark, str(tmp_path))
        .toPandas()
        .merge(labels[labels.doc_id % 4 == 0])
    )
    assert (
        held_out.is_toxic[held_out.toxic == 1].mean() >= 0.5
        and held_out.is_toxic[held_out.toxic == 0].mean() <= 0.03
    )


def test_quality_filter_agrees_with_unseen_labels(spark, tables):
    docs = run_query_and_join_documents(queries.document_quality, spark, tables)
    assert list(docs[list(COUNT_COLUMNS)].itertuples(index=False)) == [
        naive_quality_counts(text) for text in docs.text
    ]
    eval_docs = docs[docs.quality.notna() & ~docs.base_failed]
    assert eval_docs.kept.eq(eval_docs.quality).mean() >= 0.98


def test_packed_pieces_have_correct_checksums_and_low_padding(spark, small_tables):
    packed_df = queries.packed_pieces(spark, small_tables)
    docs = pd.read_parquet(f"{small_tables}/documents.parquet")
    encodings = Tokenizer.from_file(default_tokenizer_path()).encode_batch(
        docs.text.tolist(), add_special_tokens=False
    )
    token_ids = {
        doc_id: np.array([*encoding.ids, 0], "<u4")
        for doc_id, encoding in zip(docs.doc_id, encodings)
    }
    expected = [
        (doc_id, start, zlib.crc32(token_ids[doc_id][start : start + 2048]))
        for doc_id in token_ids
        for start in range(0, len(token_ids[doc_id]), 2048)
    ]
    assert collect_sorted_rows(packed_df, "doc_id", "start", "ids_crc32") == sorted(
        expected
    )
    loads = validate_and_get_bin_loads(
        collect_sorted_rows(packed_df, "sequence_id", "offset", "length")
    )
    assert max(loads) == 2048 and len(loads) <= sum(loads) / 2048 + 2


def test_loss_masks_have_one_entry_per_non_system_turn(spark, small_tables):
    perspectives = queries.chat_perspectives(spark, small_tables).toPandas()
    turns = pd.read_parquet(f"{small_tables}/conversations.parquet")
    assert perspectives.loss_mask.map(len).sum() == turns.role.ne("system").sum()


def test_secret_digests_and_counts_match_pattern_spans(spark, tables):
    docs = run_query_and_join_documents(queries.document_secrets, spark, tables)
    for doc in docs.itertuples():
        expected_spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end in find_pattern_spans(doc.text, whole_matches=True)
        ]
        assert doc.base_sha256 == sha256(",".join(expected_spans).encode()).hexdigest()
        assert doc.n_assign + doc.n_access + doc.n_hex == len(expected_spans) and set(
            expected_spans
        ) <= set(doc.spans.split(","))
    assert (
        docs.n_assign.any()
        and docs.text[docs.n_inferred > 0].str.contains("(?i)token").all()
    )


def test_secret_assignment_span_starts_at_keyword(spark, tmp_path):
    # These are fake credentials.
    cases = [
        ("😀 PassWord : 'abc.12' token=short", (1, 0, 0), "assign:2:20"),
        (
            f"apikey={'0' * 24} secret:AKIA{'Z' * 16}",
            (2, 1, 1),
            "assign:0:31,hex:7:31,assign:32:59,access:39:59",
        ),
        (None, (0, 0, 0), ""),
    ]
    data_dir = write_table(
        tmp_path,
        DOCUMENTS,
        [(doc_id, case[0], None, None, None) for doc_id, case in enumerate(cases)],
    )
    actual = [
        tuple(row[1:6])
        for row in sorted(queries.document_secrets(spark, data_dir).collect())
    ]
    assert actual == [
        (*counts, sha256(spans.encode()).hexdigest(), spans)
        for _, counts, spans in cases
    ]


def test_fingerprints_are_hex_encoded(spark, small_tables):
    docs = run_query_and_join_documents(queries.near_duplicates, spark, small_tables)
    assert docs.fingerprint.tolist() == [
        f"{naive_simhash(text):016x}" for text in docs.text
    ]
    assert docs.groupby("text").component_id.nunique().eq(1).all()


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = Random(0)
    benchmark_text = generate_text(rng, 30)
    texts = [generate_text(rng, 80, language) for language in ("xa", "xb") * 15]
    # This is a fake password.
    dirty_texts = [
        "12345",
        texts[0],
        f"{generate_text(rng, 50)} {benchmark_text}",
        f"{generate_text(rng, 50)} password: hunter22",
    ]
    labels = ["xa", "xb"] * 15 + [None] * len(dirty_texts)
    rows = [
        (doc_id, text, labels[doc_id], "s", len(text))
        for doc_id, text in enumerate(texts + dirty_texts)
    ]
    write_table(tmp_path, BENCHMARK, [(1, benchmark_text)])
    packed_df = corpus_pipeline.run(
        spark, write_table(tmp_path, DOCUMENTS, rows), str(tmp_path / "out")
    )
    stage_outputs = [
        pd.read_parquet(tmp_path / "out" / name) for name, _ in corpus_pipeline.STAGES
    ]
    assert [set(range(34)) - set(output.doc_id) for output in stage_outputs] == [
        {30},
        {30, 31},
        *[{30, 31, 32}] * 3,
    ]
    assert all(
        list(output.columns) == list(DOCUMENTS.columns) for output in stage_outputs[:-1]
    )
    assert (
        stage_outputs[3].set_index("doc_id").text[33].endswith("password: <SECRET>")
        and packed_df.count() == 31
    )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["no rows", "odd rows"])
def test_stages_handle_edge_case_rows_and_preserve_extra_columns(spark, tmp_path, rows):
    data_dir = write_table(tmp_path, BENCHMARK, [(None, None)])
    outputs = Outputs(spark)
    docs_df = create_documents_df(
        spark,
        [(*row, "xa", None, None) for row in rows],
        "lang string, source string, n_chars long",
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert (
            outputs.keep(name, stage(spark, docs_df, data_dir)).dtypes == docs_df.dtypes
        )
    assert corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).count() == len(rows)


def test_broadcast_model_unpickles_without_package_installed(spark, tmp_path):
    broadcast_model = broadcast_with_class(Ftrl(epochs=7))
    script = (
        "import pickle, sys; assert pickle.load(open(sys.argv[1], 'rb')).epochs == 7"
    )
    subprocess.run(
        [sys.executable, "-I", "-c", script, broadcast_model._path],
        cwd=tmp_path,
        check=True,
    )


@pytest.mark.parametrize("name", queries.__all__)
def test_queries_handle_edge_case_tables(spark, odd_tables, name):
    result = getattr(queries, name)(spark, odd_tables).toArrow()
    assert len(result)
    if "doc_id" in result.column_names:
        assert set(result["doc_id"].to_pylist()) == set(
            pd.read_parquet(f"{odd_tables}/documents.parquet").doc_id
        )


@pytest.mark.parametrize(
    "name",
    [
        "benchmark_contamination",
        "near_duplicates",
        "packed_pieces",
        "chat_perspectives",
    ],
)
def test_results_are_unchanged_when_tables_are_too_large_to_broadcast(
    spark, small_tables, monkeypatch, name
):
    expected = collect_sorted_rows(getattr(queries, name)(spark, small_tables))
    monkeypatch.setattr(groups, "is_small", lambda _: False)
    assert collect_sorted_rows(getattr(queries, name)(spark, small_tables)) == expected


@pytest.mark.parametrize(
    "operator", [remove_repeats, near_duplicate_groups, queries.packing_manifest]
)
def test_results_are_unchanged_after_task_retries(spark, small_tables, operator):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    docs_df = spark.read.parquet(f"{small_tables}/documents.parquet").repartition(3)
    assert collect_sorted_rows(
        operator(docs_df.mapInArrow(fail_first_attempt, docs_df.schema))
    ) == collect_sorted_rows(operator(docs_df))
