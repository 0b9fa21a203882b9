import random

import pytest

import corpus_pipeline
from searchtide.llm.queries import load_default_tokenizer
from searchtide.scratch import materialize
from tests.llm.support import EDGE_CASE_DOCS, make_docs_df, generate_text
from tests.support import assert_same_rows, rows_of

pytestmark = pytest.mark.usefixtures("tokenizer_dir")


def write_data_folder(spark, data_dir, docs, labels, benchmark_items):
    make_docs_df(spark, docs).write.parquet(f"{data_dir}/documents.parquet")
    for name, rows, schema in (
        ("labels", labels, "doc_id bigint, quality int"),
        ("benchmark", benchmark_items, "item_id bigint, text string"),
    ):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_removes_targeted_content_and_preserves_clean_docs(spark, tmp_path):
    rng = random.Random(0)
    clean = {
        i: f"{generate_text(rng, 30, 300)}\n{generate_text(rng, 30, 300)}"
        for i in range(60)
    }
    # Synthetic low-quality documents.
    low_quality = {
        i: generate_text(rng, 40, 300).replace(" ", "$$$ ") for i in range(100, 130)
    }
    benchmark_item = generate_text(rng, 25, 300)
    unique_line = generate_text(rng, 30, 300)
    injected = {
        200: f"{unique_line}\n{clean[0]}",
        201: clean[1].replace(" ", "  "),
        202: f"{generate_text(rng, 20, 300)} {benchmark_item}",
    }
    labels = [
        (i, int(i not in low_quality))
        for i in [*clean, *low_quality, *dict(EDGE_CASE_DOCS)]
    ]
    rows = [*(clean | low_quality | injected).items(), *EDGE_CASE_DOCS]
    data_dir = write_data_folder(spark, tmp_path, rows, labels, [(1, benchmark_item)])

    docs_df, expected = (
        spark.read.parquet(f"{data_dir}/documents.parquet"),
        clean | injected,
    )
    changes_by_stage = [{}, {200: unique_line}, {201: None}, {202: None}]
    for (name, stage), changes in zip(corpus_pipeline.STAGES, changes_by_stage):
        result = materialize(stage(spark, docs_df, data_dir), name)
        assert result.dtypes == docs_df.dtypes
        expected = {i: text for i, text in (expected | changes).items() if text}
        regular_docs_df = result.filter("doc_id between 0 and 999").select(
            "doc_id", "text"
        )
        assert_same_rows(regular_docs_df, expected.items())
        docs_df = result
    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    decoded_df = encoded_df.select("doc_id", load_default_tokenizer().decode("ids"))
    assert_same_rows(decoded_df, rows_of(docs_df.select("doc_id", "text").fillna("")))


def test_detects_benchmark_item_after_line_dedup_removes_its_middle_line(
    spark, tmp_path
):
    rng = random.Random(1)
    clean = {i: generate_text(rng, 60, 300) for i in range(60)}
    # Synthetic low-quality documents and benchmark items.
    low_quality = {
        i: generate_text(rng, 40, 300).replace(" ", "$$$ ") for i in range(100, 130)
    }
    benchmark_items = [
        (n, "\n".join(generate_text(rng, num_words, 300) for num_words in (n, 30, 4)))
        for n in (9, 6)
    ]
    contaminated = {
        i: f"{generate_text(rng, 30, 300)} {item} {generate_text(rng, 30, 300)}"
        for i, (_, item) in enumerate(benchmark_items * 2, 200)
    }
    labels = [(i, int(i not in low_quality)) for i in [*clean, *low_quality]]
    data_dir = write_data_folder(
        spark,
        tmp_path,
        (clean | low_quality | contaminated).items(),
        labels,
        benchmark_items,
    )
    assert_same_rows(
        corpus_pipeline.run(spark, data_dir).select("doc_id"), [(i,) for i in clean]
    )


def test_run_on_empty_tables(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, [], [], []))
    assert (
        result.columns == ["doc_id", "ids", "n_tokens", "round_trip"]
        and result.isEmpty()
    )
