import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from perfdelta.cli import main
from perfdelta.llm.__main__ import PARSER
from perfdelta.sources.folders import materialize_table
from tests.llm.support import (
    collect_multiset,
    collect_by_id,
    make_documents,
    generate_text,
    words,
)


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame(
        [(1, generate_text("item", 30))], "item_id long, text string"
    )


def test_each_stage_removes_only_expected_content(spark, benchmark):
    texts = [generate_text(seed) for seed in range(10)]
    texts += [
        "12345 !!!",
        f"Ren vi.\n{generate_text(3)}",
        " ".join([*generate_text(5).split(), "tor"]),
    ]
    texts += [" ".join([*words("host", 100), generate_text("item", 30)])]
    documents_df = make_documents(spark, texts).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    schema, dropped_ids = documents_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_rows, documents_df = collect_by_id(documents_df), materialize_table(
            stage(spark, documents_df, {"benchmark": benchmark})
        )
        assert documents_df.dtypes == schema
        dropped_ids[name] = input_rows.keys() - collect_by_id(documents_df).keys()
    assert dropped_ids == {
        "language_id": {10},
        "line_dedup": set(),
        "near_dedup": {12},
        "decontamination": {13},
    }
    assert {row.doc_id: (row.text, row.n_chars) for row in documents_df.collect()} == {
        doc_id: (text, len(text))
        for doc_id, text in [*enumerate(texts[:10]), (11, "Ren vi.")]
    }


def test_handles_edge_case_rows_end_to_end(spark, odd_documents, benchmark):
    chunks_df = corpus_pipeline.run(
        spark, {"documents": odd_documents, "benchmark": benchmark}
    )
    packed_counts = collect_multiset(chunks_df.filter("piece = 0"), "doc_id")
    assert [packed_counts[doc_id,] for doc_id in (1, 2, 3, 4, 5, 6, 7, 9, None)] == [
        1,
        0,
        0,
        0,
        0,
        0,
        1,
        2,
        1,
    ]


def test_handles_empty_input(spark, no_documents, benchmark):
    assert (
        corpus_pipeline.run(
            spark, {"documents": no_documents, "benchmark": benchmark}
        ).count()
        == 0
    )


def test_job_runs_from_cli(spark, sample, tmp_path):
    path_args = [
        "--target",
        str(tmp_path / "shards"),
        "--output",
        str(tmp_path / "report"),
    ]
    main(["shard_documents", "--source", sample, "--shards", "4", *path_args], PARSER)
    assert collect_multiset(spark.read.parquet(str(tmp_path / "shards")), "shard") == {
        (shard,): 250 for shard in range(4)
    }
