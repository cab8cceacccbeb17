"""Test the corpus reports and pipeline against the sample tables."""

import hashlib
import html
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from loanloom.llm import queries, sql
from loanloom.llm.batches import stage
from loanloom.llm.recipe import read_table
from tests.llm.corpus import split_on_whitespace, collect_sorted, run_corpus_sql
from tests.llm.test_personal_data import find_reference_pii_spans
from tests.support import assert_same_rows, frame


@pytest.fixture(scope="module")
def folder(sample_data):
    return sample_data / "sf0.01"


def table(data_dir, name: str) -> list[dict]:
    arrow_table = pq.read_table(data_dir / f"{name}.parquet")
    return arrow_table.sort_by(arrow_table.column_names[0]).to_pylist()


@pytest.mark.parametrize(
    "query",
    [queries.benchmark_overlap, queries.repeated_passages, queries.near_duplicates],
)
def test_report_matches_reference_sql(spark, folder, query):
    expected = run_corpus_sql(getattr(sql, query.__name__.upper()), folder)
    assert_same_rows(query(spark, str(folder)).collect(), expected)


def test_personal_data_lists_every_certain_span(spark, folder):
    rows = collect_sorted(queries.personal_data(spark, folder))
    for row, document in zip(rows, table(folder, "documents"), strict=True):
        spans = sorted(
            find_reference_pii_spans(document["text"]), key=lambda span: span[1]
        )
        serialised_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialised_spans).encode()).hexdigest()
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(spans)
        assert set(serialised_spans) <= set(row.spans.split(","))
        assert not row.spans or re.search(r"\d", document["text"])


def test_source_mix_upsamples_by_50_percent(spark, folder):
    rows = collect_sorted(queries.source_mix(spark, folder))
    texts = [row["text"] for row in table(folder, "documents")]
    assert [row.size for row in rows] == [
        len(split_on_whitespace(text)) for text in texts
    ]
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in rows))
    for source, target in targets.items():
        assert sum(row.taken for row in rows if row.source == source) == pytest.approx(
            target, rel=0.05
        )


def test_page_texts_match_article_content(spark, folder):
    rows = collect_sorted(queries.page_texts(spark, folder), "page_id")
    for row, page in zip(rows, table(folder, "pages"), strict=True):
        blocks = re.split(
            r"<[^>]*>", re.search(r"(?s)<article>(.*)</article>", page["html"])[1]
        )
        lines = (
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        assert row.text == "\n".join(lines)


def test_predicts_language_of_held_out_documents(spark, folder):
    pairs = list(
        zip(
            collect_sorted(queries.languages(spark, folder)),
            table(folder, "documents"),
            strict=True,
        )
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row, _ in pairs
    )
    assert (
        np.mean(
            [
                row.lang_pred == document["lang"]
                for row, document in pairs
                if row.held_out
            ]
        )
        >= 0.97
    )


def test_classifies_every_url_and_shards_every_document(spark, folder):
    verdict_counts = Counter(
        row.verdict for row in queries.url_verdicts(spark, folder).collect()
    )
    assert verdict_counts.keys() == {
        "allow",
        "block",
    } and verdict_counts.total() == len(table(folder, "pages"))
    sizes = [len(row["text"].encode()) for row in table(folder, "documents")]
    assert [
        row.n_bytes for row in collect_sorted(queries.shards(spark, folder))
    ] == sizes


def test_similar_vectors_meets_recall_target(spark, folder):
    embeddings = np.array([row["embedding"] for row in table(folder, "embeddings")])
    unit_vectors = embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True)
    exact_top_k = np.argsort(
        9 * np.eye(len(unit_vectors)) - unit_vectors @ unit_vectors.T, axis=1
    )[:, :5]
    expected = {
        (query_id, vec_id)
        for query_id in range(0, len(unit_vectors), 50)
        for vec_id in exact_top_k[query_id]
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in queries.similar_vectors(spark, folder).collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_each_pipeline_stage_produces_expected_output(spark, folder):
    benchmark_text = table(folder, "benchmark")[0]["text"]
    words = " ".join(
        row["text"] for row in table(folder, "documents") if row["lang"] == "en"
    ).split()
    clean_text = " ".join(words[0:6_000:20])
    other_text = " ".join(words[1:6_000:20])
    # Synthetic documents: a clean one, its exact and near duplicates, a contaminated one, and two with no language.
    synthetic_texts = [
        clean_text,
        clean_text,
        f"{clean_text} more",
        f"{other_text} {benchmark_text}",
        "12 34",
        None,
    ]
    original_df = read_table(spark, folder, "documents")
    synthetic_df = frame(
        spark,
        original_df.schema.toDDL(),
        [(-9 + i, text) for i, text in enumerate(synthetic_texts)],
    )
    docs_df = original_df.union(synthetic_df)
    retained_by_stage = {}
    word_counts = {}
    for stage_name, transform in corpus_pipeline.STAGES:
        assert docs_df.dtypes == original_df.dtypes
        docs_df = stage(transform(spark, docs_df, folder))
        rows = docs_df.collect()
        retained_by_stage[stage_name] = {
            row.doc_id + 9 for row in rows if row.doc_id < 0
        }
        word_counts[stage_name] = sum(
            len(split_on_whitespace(row.text)) for row in rows
        )
    assert list(retained_by_stage.values()) == [{0, 1, 2, 3}, {0, 3}, {0}, {0}, {0}]
    assert word_counts["decontamination"] > 0.8 * word_counts["language_id"]
    assert word_counts["mixing"] == pytest.approx(
        1.5 * word_counts["decontamination"], rel=0.01
    )
    assert word_counts["sharding"] == word_counts["mixing"]
    assert "shard_id" in docs_df.columns


def test_pipeline_runs_on_empty_tables(spark, folder, tmp_path):
    for name in ("documents", "benchmark"):
        pq.write_table(
            pq.read_table(folder / f"{name}.parquet")[:0], tmp_path / f"{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
