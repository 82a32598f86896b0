"""The whole pipeline, and every text job on empty tables, over small rows made up for these tests."""

import random

import pytest

import corpus_pipeline
from crease.llm import contamination, host_quality, language, line_frequency, main_text, mixing, near_copies, token_files, tool_calls, url_filter

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
# Columns with names that stages also use for their own.
MORE = ", set string, rules string, copies long, leaks string, _copy long, verdict string, size long, id string"


@pytest.fixture(scope="module")
def passages():
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 8))) for _ in range(900)]
    return [" ".join(rng.choices(words, k=90)) for _ in range(40)]


def folder(spark, tmp_path, rows, benchmark, schema=COLUMNS):
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("schema", [COLUMNS, COLUMNS + MORE])
def test_pipeline_keeps_clean_documents_only(spark, tmp_path, passages, schema):
    texts = dict(enumerate(passages[:30]))
    leaked = " ".join(passages[35].split()[20:45])
    texts |= {30: passages[3], 31: passages[4] + " more", 32: f"{passages[31]} {leaked} {passages[32]}", 33: None, 34: "", 35: "too short"}
    extra = ("x", "x", 1, "x", 1, "x", 1, "x") if schema != COLUMNS else ()
    rows = [(k, t, None, ("a", "b", None)[k % 3], None, *extra) for k, t in texts.items()]
    root = folder(spark, tmp_path, [*rows, rows[5]], [(1, passages[35]), (2, None)], schema)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, root)
        assert docs.columns == [part.split()[0] for part in schema.split(", ")], name
    assert {r[0] for r in docs.select("doc_id").collect()} == set(range(30))
    result = corpus_pipeline.run(spark, root).collect()
    assert result and {r["doc_id"] for r in result} <= set(range(30))


def test_pipeline_of_no_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, folder(spark, tmp_path, [], [])).count() == 0


def test_text_jobs_on_empty_tables(spark):
    docs = spark.createDataFrame([], COLUMNS)
    items = spark.createDataFrame([], "item_id long, text string")
    calls = spark.createDataFrame([], "conv_id long, call_id string, name string, arguments string, needs array<string>")
    results = spark.createDataFrame([], "conv_id long, call_id string, content string")
    tools = spark.createDataFrame([], "name string, parameters string")
    found = [
        host_quality.keep_quality(docs), url_filter.judge_urls(docs, url_col="text"), contamination.benchmark_spans(docs, items),
        mixing.mixed_rows(docs), line_frequency.drop_boilerplate(docs), tool_calls.link_tool_calls(calls, results, tools),
        token_files.token_round_trip(docs), near_copies.keep_first_copies(docs), main_text.with_main_text(docs, "text", "article"),
        language.with_language(docs, language.profiles(docs)),
    ]
    assert [df.count() for df in found] == [0] * 10
