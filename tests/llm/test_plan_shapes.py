"""Check the physical plans of the corpus queries and their intermediate tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from searchtide.llm import queries
from tests.llm.support import make_docs_df
from tests.support import get_executed_plan


@pytest.mark.parametrize("query", [queries.deduplicated_lines, queries.license_notices])
def test_plans_have_no_python_udfs_or_cross_joins(spark, tmp_path, monkeypatch, query):
    docs = [(doc_id, "All rights reserved.\n" * 3) for doc_id in range(2)]
    make_docs_df(spark, docs).write.parquet(f"{tmp_path}/documents.parquet")
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    plans.append(get_executed_plan(query(spark, str(tmp_path))))
    assert len(plans) > 1
    assert not re.search("Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", "".join(plans))


@pytest.mark.usefixtures("tokenizer_dir")
def test_encoding_is_one_pass_without_a_shuffle(spark, small_dir):
    plan = get_executed_plan(queries.piece_ids(spark, small_dir))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
