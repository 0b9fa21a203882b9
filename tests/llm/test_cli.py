import random

import pytest
from pyspark.errors import AnalysisException

from searchtide.llm import language_model, quality, queries
from searchtide.llm.cli import main
from tests.llm.support import EDGE_CASE_DOCS, make_docs_df, generate_text
from tests.support import assert_same_rows, rows_of

FIRST, SECOND, THIRD = (generate_text(random.Random(seed), 30) for seed in range(3))


@pytest.fixture
def job(spark, tmp_path):
    """Return a function that runs a CLI job and returns its output directory.

    DataFrame options are first written to Parquet and then passed to the job by path.
    """

    def run(name, **options):
        argv = [name, "--out", out := f"{tmp_path}/{name}"]
        for option, value in options.items():
            if hasattr(value, "write"):
                value.coalesce(1).write.parquet(
                    value := f"{out}-{option}", mode="ignore"
                )
            argv += [f"--{option.replace('_', '-')}", str(value)]
        main(argv, spark)
        return out

    return run


def stored(spark, path, *columns):
    return rows_of(spark.read.parquet(path).select(*columns or "*"))


def test_cleaning_jobs_can_be_chained(spark, job):
    texts = [FIRST, FIRST, f"own\n{FIRST}", SECOND, f"a {THIRD} b", f"c {THIRD} d"]
    docs = make_docs_df(spark, enumerate(texts))
    benchmark = make_docs_df(spark, [(1, SECOND)]).withColumnRenamed(
        "doc_id", "item_id"
    )
    out = job("dedup-lines", docs=job("dedup-near", docs=docs, max_distance=0))
    out = job("decontaminate", docs=out, benchmark=benchmark)
    out = job("dedup-substrings", docs=out, min_length=100)
    expected = [(0, FIRST), (2, "own"), (4, "ab"), (5, "cd")]
    assert spark.read.parquet(out).dtypes == docs.dtypes
    out = job("shard", docs=out, shards=2)
    assert_same_rows(stored(spark, f"{out}/rows", "doc_id", "text"), expected)


def test_saved_classifier_filters_unseen_documents(spark, job):
    # The low-quality documents are synthetic.
    texts = [generate_text(random.Random(i), 40, 200) for i in range(62)]
    texts[::2] = [text.upper().replace(" ", "!! ") for text in texts[::2]]
    rows = [*enumerate(texts)]
    docs = make_docs_df(spark, rows[:60])
    model = job(
        "train-quality",
        docs=docs,
        labels=docs.selectExpr("doc_id", "doc_id % 2 quality"),
    )
    out = job("filter-quality", docs=make_docs_df(spark, rows[60:]), model=model)
    assert stored(spark, out, "doc_id", "text") == [rows[61]]


def test_saved_language_model_scores_match_in_memory_model(spark, job):
    docs = make_docs_df(
        spark,
        [
            *((i, generate_text(random.Random(i), 50, 90)) for i in range(9)),
            *EDGE_CASE_DOCS,
        ],
    )
    model = job("train-language-model", docs=docs, states=3, iterations=1)
    trained = language_model.train_language_model(
        docs.coalesce(1), states=3, iterations=1
    )
    scores = job("score-texts", docs=docs, model=model)
    assert_same_rows(
        stored(spark, scores), rows_of(language_model.score_texts(docs, trained))
    )
    with pytest.raises(ValueError, match="another kind of model"):
        quality.load_quality_model(spark, model)


def test_encode_decode_round_trips_and_does_not_overwrite_output(
    spark, job, tokenizer_dir
):
    rows = [(1, FIRST), (2, "Ünï 😀")]
    model = f"{tokenizer_dir}/{queries.SENTENCEPIECE_MODEL_FILE}"
    encoded = job("encode", docs=make_docs_df(spark, rows), model=model)
    assert_same_rows(stored(spark, job("decode", encoded=encoded, model=model)), rows)
    with pytest.raises(AnalysisException, match="already exists"):
        job("decode", encoded=encoded, model=model)


def test_scan_licenses_accepts_custom_templates(spark, job):
    templates = make_docs_df(spark, [(1, FIRST)], clashing=False).selectExpr(
        "'Own' license", "text"
    )
    out = job(
        "scan-licenses",
        docs=make_docs_df(spark, [(1, f"{SECOND} {FIRST}")]),
        templates=templates,
    )
    assert stored(spark, out, "doc_id", "licenses") == [(1, ["Own"])]


def test_saved_index_returns_nearest_neighbours(spark, job):
    vectors = spark.range(1, 6).selectExpr(
        "id vec_id", "array(double(id), 1d) embedding"
    )
    index = job("build-index", vectors=vectors)
    out = job(
        "search-index", index=index, vectors=vectors.filter("vec_id = 5"), neighbours=2
    )
    assert_same_rows(stored(spark, out), [(5, 1, 4, 21.0), (5, 2, 3, 16.0)])
