"""Test the named queries and the corpus pipeline on full tables against SQL or brute-force references."""

import hashlib
import re
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from skyledger.expected import load_expected_sql
from skyledger.llm import queries, steps
from skyledger.llm.corpus import Corpus
from skyledger.operators import joins
from skyledger.sources.scratch import scratch_root
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.llm.test_pii import REFERENCE_PATTERNS, reference_pii_spans
from tests.llm.test_suffix_dedup import brute_force_dedup
from tests.llm.test_token_files import BYTE_BPE


def read_texts_by_id(folder, table_name="documents") -> dict:
    ids, texts, *_ = (
        pq.read_table(folder / f"{table_name}.parquet").to_pydict().values()
    )
    return {key: text or "" for key, text in zip(ids, texts)}


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


@pytest.mark.parametrize(
    "query",
    [queries.exact_copies, queries.near_copies],
    ids=lambda query: query.__name__,
)
def test_query_matches_reference_sql(spark, snapshot_dir, query):
    conn = duckdb.connect()
    conn.read_parquet(str(snapshot_dir / "documents.parquet")).create_view("documents")
    assert to_multiset(query(spark, str(snapshot_dir))) == Counter(
        conn.execute(load_expected_sql(query)).fetchall()
    )


@pytest.mark.parametrize(
    "query", [queries.exact_copies, queries.source_mix, queries.chat_texts]
)
def test_native_query_plans_have_no_python_operators(
    spark, snapshot_dir, query, monkeypatch, capsys
):
    def explain_and_materialize(
        df, *args, materialize=steps.materialize_and_measure, **metrics
    ):
        df.explain()
        return materialize(df, *args, **metrics)

    for module in (steps, joins):
        monkeypatch.setattr(module, "materialize_and_measure", explain_and_materialize)
    query(spark, str(snapshot_dir)).explain()
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_repeated_strings(spark, snapshot_dir):
    folder = snapshot_dir.with_name("sf0.001")
    texts = {doc_id: text.encode() for doc_id, text in read_texts_by_id(folder).items()}
    assert to_multiset(queries.repeated_strings(spark, str(folder))) == Counter(
        (
            doc_id,
            len(text),
            len(text) - len(deduplicated),
            len(spans),
            sha256(deduplicated),
        )
        for (doc_id, text), (spans, deduplicated) in zip(
            texts.items(), brute_force_dedup(list(texts.values()), 200)
        )
    )


def test_license_scan(spark, snapshot_dir):
    phrases = {
        "gnu general public license": "gpl",
        "apache license": "apache",
        "cc by": "cc-by",
        "mit license": "mit",
    }
    texts = read_texts_by_id(snapshot_dir)
    rows = queries.license_scan(spark, str(snapshot_dir)).collect()
    assert len(rows) == len(texts) and any(row.n_base for row in rows)
    for row in rows:
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            texts[row.doc_id].encode().lower().decode(),
        )
        ngrams = (
            (pos, " ".join(words[pos : pos + size]))
            for size in (2, 4)
            for pos in range(len(words) - size + 1)
        )
        matches = {pos: phrases[phrase] for pos, phrase in ngrams if phrase in phrases}
        labels = ",".join(sorted(set(matches.values())))
        assert row[1:6] == (
            len(words),
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
            labels,
        )
        assert (
            set(matches.values()) <= set(row.labels.split(",")) and 0 <= row.score <= 1
        )


def test_personal_data(spark, snapshot_dir):
    texts = read_texts_by_id(snapshot_dir)
    rows = queries.personal_data(spark, str(snapshot_dir)).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        spans = reference_pii_spans(texts[row.doc_id])
        counts, serialized = Counter(span[0] for span in spans), ",".join(
            ":".join(map(str, span)) for span in spans
        )
        assert row[1:6] == (
            *(counts[pii_type] for pii_type in REFERENCE_PATTERNS),
            sha256(serialized.encode()),
        )
        assert row.spans.startswith(serialized)


def test_quality_on_held_out_labels(spark, snapshot_dir):
    labels_df = spark.read.parquet(str(snapshot_dir / "labels.parquet"))
    held_out_df = (
        queries.quality_scores(spark, str(snapshot_dir))
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    confusion_matrix = to_multiset(held_out_df, "quality", "predicted")
    assert confusion_matrix[1, 1] >= 0.97 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 0] >= 0.9 * (
        confusion_matrix[0, 0] + confusion_matrix[0, 1]
    )


def test_benchmark_overlap(spark, snapshot_dir):
    items = read_texts_by_id(snapshot_dir, "benchmark")
    texts = read_texts_by_id(snapshot_dir)
    contaminated_ids = {
        key
        for key, text in texts.items()
        if any(item.casefold() in text.casefold() for item in items.values())
    }
    actual = to_multiset(
        queries.benchmark_overlap(spark, str(snapshot_dir)), "doc_id", "contaminated"
    )
    assert contaminated_ids and actual == Counter(
        (doc_id, doc_id in contaminated_ids) for doc_id in texts
    )


def write_corpus(spark, folder, docs, labels, benchmark_items) -> str:
    for name, rows, schema in (
        ("documents", docs, "doc_id long, text string, source string, score string"),
        ("labels", labels, "doc_id long, quality int"),
        ("benchmark", benchmark_items, "item_id long, text string"),
    ):
        spark.createDataFrame(rows, schema).write.parquet(
            str(folder / f"{name}.parquet")
        )
    return str(folder)


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    # The low-quality documents, duplicates and benchmark contamination are synthetic.
    clean = {i: generate_text(i, 150) for i in range(60)}
    low_quality = {i: generate_text(i, 150).replace(" ", "### ") for i in range(60, 80)}
    texts = (
        clean
        | low_quality
        | {
            80: clean[0],
            81: apply_random_edits(clean[1], 1, 0),
            82: f"{generate_text(82, 100)} {generate_text(999, 30)}",
        }
    )
    docs = [(doc_id, text, "ab"[doc_id % 2], "extra") for doc_id, text in texts.items()]
    folder = write_corpus(
        spark,
        tmp_path,
        docs,
        [(i, int(i < 60)) for i in range(20, 75)],
        [(0, generate_text(999, 30))],
    )

    current_df, ids_by_stage = Corpus(spark, folder).documents, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        current_df = steps.stored(stage(spark, current_df, folder), name)
        assert set(to_multiset(current_df)) <= set(docs)
        ids_by_stage.append(Counter(row.doc_id for row in current_df.collect()))
    assert ids_by_stage[:3] == [
        Counter([*clean, 80, 81, 82]),
        Counter([*clean, 82]),
        Counter([*clean]),
    ]
    assert ids_by_stage[3] == Counter({doc_id: 2 - doc_id % 2 for doc_id in clean})

    tokenizer = Tokenizer.from_file(str(BYTE_BPE))
    offset = 0
    output_rows = sorted(
        corpus_pipeline.STAGES[-1][1](spark, current_df, folder).collect()
    )
    for doc_id, row in zip(
        sorted(ids_by_stage[3].elements()), output_rows, strict=True
    ):
        ids = [*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 0]
        assert row == (
            doc_id,
            offset,
            len(ids),
            zlib.crc32(b"".join(token_id.to_bytes(4, "little") for token_id in ids)),
        )
        offset += len(ids)


def test_pipeline_retains_only_current_stage_input(spark, snapshot_dir, monkeypatch):
    def list_materialized_stages() -> list[str]:
        return [
            path.name.partition("-")[0]
            for path in Path(scratch_root(spark)).glob("*/watched_*")
        ]

    def spy_stage(spark, docs_df, *folders):
        calls.append((list_materialized_stages(), docs_df.count()))
        return docs_df

    calls = []
    n_docs = len(read_texts_by_id(snapshot_dir))
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(f"watched_{i}", spy_stage) for i in range(4)]
    )
    corpus_pipeline.run(spark, str(snapshot_dir))
    assert calls == [([], n_docs), *(([f"watched_{i}"], n_docs) for i in range(3))]
    assert list_materialized_stages() == []


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_pipeline_runs_without_labels_or_benchmark(spark, tmp_path, rows):
    folder = write_corpus(spark, tmp_path, [(*row, None, None) for row in rows], [], [])
    output_rows = corpus_pipeline.run(spark, folder, str(tmp_path / "tokens")).collect()
    assert {row.doc_id for row in output_rows} == {doc_id for doc_id, _ in rows}


def test_cli_reports_document_and_token_counts(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    documents(spark, [(1, "two words"), (2, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    corpus_pipeline.main([str(tmp_path), str(tmp_path / "tokens")])
    assert capsys.readouterr().out == "2 documents, 4 tokens\n"
