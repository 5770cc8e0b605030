"""Tests for the production queries and corpus pipeline on sample, synthetic, edge-case and empty tables."""

import hashlib
import re
import zlib
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

import corpus_pipeline
from claimtide.llm import queries
from claimtide.llm.__main__ import QUERIES, main
from claimtide.runtime.folders import Folder
from claimtide.runtime.scratch import materialize
from tests.helpers import get_final_plan, rows, settings
from tests.llm.corpus import (
    TextGenerator,
    make_document_table,
    documents,
    make_edge_case_documents,
    words_of,
)
from tests.llm.test_near_duplicates import simhash
from tests.llm.test_quality import generate_low_quality_text

EXPECTED_SCHEMAS = {
    queries.toxicity_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.source_mix: "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    queries.benchmark_leaks: "doc_id bigint, contaminated boolean, n_items int, similarity double, item_id bigint",
    queries.embedding_neighbours: "query_id bigint, rank int, vec_id bigint, score double",
    queries.repeated_passages: "doc_id bigint, has_repeat boolean, n_passages int, removed_words bigint",
    queries.language_predictions: "doc_id bigint, held_out boolean, lang_pred string, score double",
    queries.near_duplicate_components: "doc_id bigint, fingerprint string, component_id bigint",
    queries.secret_findings: "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans",
    queries.language_model_scores: "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens",
    queries.quality_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    corpus_pipeline.run: "doc_id bigint, text string, lang string, source string, n_chars bigint, shard bigint",
}


def run_all_queries(spark, data_dir):
    """Return each query's result. Queries run concurrently because planning time dominates on small data."""

    def run_query(query):
        result = query(spark, data_dir)
        assert ", ".join(map(" ".join, result.dtypes)).startswith(
            EXPECTED_SCHEMAS[query]
        )
        return result.toArrow().to_pandas()

    with ThreadPoolExecutor(4) as pool:
        return dict(zip(EXPECTED_SCHEMAS, pool.map(run_query, EXPECTED_SCHEMAS)))


def assign_folds(doc_ids, num_folds):
    return doc_ids.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % num_folds)


@pytest.fixture(scope="module")
def answers(spark, sample_dir):
    return run_all_queries(spark, sample_dir)


@pytest.fixture(scope="module")
def beside_truth(answers, sample_dir):
    """Return a function that joins a query's per-document result with the documents and their labels."""
    docs, labels = (
        pd.read_parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )

    def join_ground_truth(query):
        assert sorted(answers[query]["doc_id"]) == sorted(docs["doc_id"])
        return docs.merge(labels, how="left").merge(
            answers[query], on="doc_id", suffixes=("", "_left")
        )

    return join_ground_truth


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    """Write a synthetic corpus and return its directory.

    Documents 0-79 are high quality and 80-119 are low quality. Documents 120-123 hold an exact duplicate,
    a near duplicate, a benchmark leak and a fake secret, in that order.
    """
    generator = TextGenerator()
    data_dir = tmp_path_factory.mktemp("planted")
    item = generator.line(30)
    texts = [generator.prose(40 if doc_id == 1 else 4) for doc_id in range(80)] + [
        generate_low_quality_text(generator) for _ in range(40)
    ]
    texts += [
        texts[0],
        f"{texts[1]} Postscript.",
        f"{generator.prose()} {item}.",
        f"{generator.prose()} Token = 'made-up'.",
    ]
    tables = {
        "documents": make_document_table(
            (doc_id, text, "north", "abc"[doc_id % 3])
            for doc_id, text in enumerate(texts)
        ),
        "labels": pa.table({"doc_id": range(120), "quality": [1] * 80 + [0] * 40}),
        "benchmark": pa.table({"item_id": [0], "text": [item]}),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    ("query", "truth", "predicted", "held_out", "accuracy"),
    [
        (queries.toxicity_scores, "toxic", "predicted", (2, 4), 0.92),
        (queries.quality_scores, "quality", "predicted", (1, 3), 0.97),
        (queries.language_predictions, "lang", "lang_pred", (2, 4), 0.98),
    ],
)
def test_classifiers_meet_held_out_accuracy(
    beside_truth, query, truth, predicted, held_out, accuracy
):
    result, (held_out_fold, num_folds) = beside_truth(query), held_out
    assert (
        result["held_out"].equals(
            assign_folds(result["doc_id"], num_folds) == held_out_fold
        )
        and result["score"].between(0, 1).all()
    )
    eval_df = result[result["held_out"]].dropna(subset=truth)
    assert (eval_df[truth] == eval_df[predicted]).mean() >= accuracy


def test_held_out_labels_do_not_leak_into_training(
    spark, answers, sample_dir, tmp_path
):
    labels = pd.read_parquet(f"{sample_dir}/labels.parquet")
    labels["toxic"] ^= assign_folds(labels["doc_id"], 4) == 2
    labels["quality"] ^= assign_folds(labels["doc_id"], 3) == 1
    labels.astype(int).to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    for query in (queries.toxicity_scores, queries.quality_scores):
        scores = [
            score for _, score in rows(query(spark, str(tmp_path)), "doc_id", "score")
        ]
        assert scores == pytest.approx(
            answers[query].sort_values("doc_id")["score"].tolist()
        )


def test_recurrent_model_beats_count_baseline_on_held_out_documents(beside_truth):
    result = beside_truth(queries.language_model_scores)
    held_out = assign_folds(result["doc_id"], 5) == 1
    assert result["n_tokens"].tolist() == [
        len(words_of(text)) + 1 for text in result["text"]
    ]
    assert set(result["train_tokens"]) == {result["n_tokens"][~held_out].sum()}
    assert (result["score"] > result["base_score"])[held_out].mean() > 0.95


def test_source_mix_assigns_weights_round_robin(beside_truth):
    sources = (
        beside_truth(queries.source_mix)
        .groupby("source")
        .agg({"size": "sum", "target": "max", "taken": "sum"})
    )
    target_per_weight = sources["target"] / [
        (5, 2, 1)[i % 3] for i in range(len(sources))
    ]
    is_capped = sources["target"] == 2 * sources["size"]
    assert target_per_weight[~is_capped].tolist() == pytest.approx(
        [target_per_weight.max()] * (~is_capped).sum()
    )
    assert sources["target"].sum() == pytest.approx(1.5 * sources["size"].sum())
    assert ((sources["taken"] - sources["target"]).abs() <= 0.5).all()
    assert (sources["target"] <= 2 * sources["size"]).all()


def test_fingerprints_are_hex_encoded_and_duplicates_share_a_component(beside_truth):
    result = beside_truth(queries.near_duplicate_components)
    assert result["fingerprint"][:100].tolist() == [
        f"{simhash(text):016x}" for text in result["text"][:100]
    ]
    assert (result.groupby("text")["component_id"].nunique() == 1).all()


def test_repeated_passages_removes_all_text_from_later_duplicates(beside_truth):
    result = beside_truth(queries.repeated_passages).sort_values("doc_id")
    duplicates = result[
        result.duplicated("text") & (result["text"].map(words_of).map(len) >= 50)
    ]
    assert len(duplicates) and set(duplicates["text_left"]) == {""}
    assert result["has_repeat"].equals(result["text"] != result["text_left"])


def test_only_documents_containing_benchmark_items_are_contaminated(
    beside_truth, sample_dir
):
    items = pd.read_parquet(f"{sample_dir}/benchmark.parquet")["text"].str.lower()
    result = beside_truth(queries.benchmark_leaks)
    assert result["contaminated"].tolist() == [
        any(item in text.lower() for item in items) for text in result["text"]
    ]


def test_secret_digest_covers_only_pattern_findings(beside_truth):
    result = beside_truth(queries.secret_findings)
    assert result["n_assign"].sum() > 0
    for row in result.itertuples():
        spans = [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("novel")
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert len(spans) == row.n_assign + row.n_access + row.n_hex


def test_empty_tables_give_empty_results(spark, sample_dir, tmp_path):
    for name in ("documents", "labels", "benchmark", "embeddings"):
        pq.write_table(
            pq.read_table(f"{sample_dir}/{name}.parquet")[:0],
            tmp_path / f"{name}.parquet",
        )
    assert all(
        result.empty for result in run_all_queries(spark, str(tmp_path)).values()
    )


def test_query_job_writes_output_and_refuses_to_overwrite(spark, planted_dir, tmp_path):
    args = ["benchmark_leaks", planted_dir, str(tmp_path / "leaks")]
    main(args, spark)
    assert rows(spark.read.parquet(args[-1]).where("contaminated"), "doc_id") == [
        (122,)
    ]
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        main(args, spark)
    assert {*QUERIES, corpus_pipeline.run} == set(EXPECTED_SCHEMAS)


def test_pipeline_deletes_intermediate_outputs_once_consumed(
    spark, planted_dir, monkeypatch
):
    inputs, exists_by_stage = [], []

    def spy_stage(spark, docs, _):
        inputs.append(Folder(spark, docs.inputFiles()[0]))
        exists_by_stage.append([file.exists() for file in inputs])
        return docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("copy", spy_stage)] * 4)
    assert corpus_pipeline.run(spark, planted_dir).count() == 124
    assert exists_by_stage[-1] == [True, False, False, True]
    assert [file.exists() for file in inputs] == [True, False, False, False]


def test_quality_stage_filters_unlabeled_documents(spark, planted_dir):
    generator = TextGenerator(seed=7)
    unlabeled_df = documents(
        spark, [(1000, generator.prose()), (1001, generate_low_quality_text(generator))]
    )
    assert rows(
        corpus_pipeline.keep_good_documents(spark, unlabeled_df, planted_dir), "doc_id"
    ) == [(1000,)]


def test_every_pipeline_stage_takes_effect(spark, planted_dir):
    docs, dropped_ids = queries.read_table(spark, planted_dir, "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs = docs, materialize(stage(spark, docs, planted_dir))
        dropped_ids.append(
            [
                doc_id
                for (doc_id,) in rows(
                    input_df.select("doc_id").exceptAll(docs.select("doc_id"))
                )
            ]
        )
    assert dropped_ids == [list(range(80, 120)), [120, 121], [122], []]
    ((text, n_chars),) = rows(docs.where("doc_id = 123"), "text", "n_chars")
    assert text.endswith("Token = '[REDACTED]'.") and n_chars == len(text)

    def count_words(df):
        return sum(len(words_of(text)) for (text,) in rows(df, "text"))

    assert count_words(
        corpus_pipeline.mix_sources(spark, docs, planted_dir)
    ) == pytest.approx(1.5 * count_words(docs), abs=2)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_preserves_columns(
    spark, planted_dir, name, stage
):
    edge_case_df = make_edge_case_documents(spark)
    result = materialize(stage(spark, edge_case_df, planted_dir))
    assert {(None,), (3,), (5,), (6,)} <= set(rows(result, "doc_id"))
    assert result.dtypes == edge_case_df.dtypes or name == "mixing"
    assert set(
        rows(result, "row", "identity", "quality", "leaks", "secrets", "size")
    ) == {("mine",) * 6}


def test_masking_does_not_recompute_n_chars_for_rows_without_secrets(
    spark, planted_dir
):
    edge_case_df = make_edge_case_documents(spark).withColumn(
        "n_chars", F.col("doc_id")
    )
    assert rows(corpus_pipeline.mask_secrets(spark, edge_case_df, planted_dir)) == rows(
        edge_case_df
    )


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.drop_near_duplicates, corpus_pipeline.mix_sources]
)
def test_join_and_deduplication_share_one_shuffle_per_side(spark, planted_dir, stage):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_final_plan(
            stage(
                spark, queries.read_table(spark, planted_dir, "documents"), planted_dir
            )
        )
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\((cast\()?identity#\d+( as|, \d)", plan
            )
        )
        == 2
    )
    assert not re.search("Cartesian|NestedLoop", plan)
