"""Test the pipeline on a corpus with one case per stage. All PII is synthetic."""

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from sojourn.sources import files
from sojourn.sources.scratch import get_session_scratch_dir
from tests.build import table
from tests.compare import assert_rows_equal
from tests.llm.corpus import make_docs_df, make_edge_case_rows, random_text

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def list_scratch_tables(spark) -> set[str]:
    names = files.list_names(spark, get_session_scratch_dir(spark))
    return {name for name in names if name.startswith(("table-", "scope-"))}


@pytest.fixture
def folder(spark, tmp_path) -> str:
    benchmark_df = table(spark, "item_id long, text string", [(1, random_text(99, 15))])
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder, word_tokenizer):
    texts = {
        1: random_text(1, 2000),
        2: "12345 !!!",
        3: None,
        4: random_text(1, 2000).upper(),
        5: random_text(1, 2000) + " ba",
        6: f"{random_text(6, 50)} {random_text(99, 15)}",
        7: f"{random_text(7, 50)} jo@example.org",
        9: "qzx wvvkj phhgf xcxq jjwp zzgh " * 30,
    }
    rows = [(n, text, "aa", "web", len(text or "")) for n, text in texts.items()]
    docs_df = table(
        spark, DOCUMENTS_SCHEMA, [*rows, (8, "日本語のテキスト", None, None, None)]
    )
    docs_df.write.parquet(f"{folder}/documents.parquet")
    tables_before = list_scratch_tables(spark)
    result_df = corpus_pipeline.run(spark, folder, f"{folder}/out")
    assert list_scratch_tables(spark) == tables_before

    stage_dfs = [
        spark.read.parquet(f"{folder}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:4]
    ]
    ids_by_stage = [sorted(row.doc_id for row in df.collect()) for df in stage_dfs]
    assert ids_by_stage == [[1, 4, 5, 6, 7], [1, 6, 7], [1, 7], [1, 7]]
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)

    expected_texts = {1: texts[1], 7: f"{random_text(7, 50)} [EMAIL]"}
    assert_rows_equal(
        stage_dfs[-1],
        [(n, text, "aa", "web", len(text)) for n, text in expected_texts.items()],
    )
    tokenizer = Tokenizer.from_file(word_tokenizer)
    encoded = {n: tokenizer.encode(text).ids for n, text in expected_texts.items()}
    assert_rows_equal(
        result_df,
        [(n, len(ids), ids, tokenizer.decode(ids)) for n, ids in encoded.items()],
    )


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("simhash_near_dedup", {None, 1001, 1002, 1003}),
        ("decontamination", {None}),
        ("pii_redaction", set()),
        ("bpe_encoding", set()),
    ],
)
def test_standalone_stage_handles_edge_case_rows_and_empty_input(
    spark, folder, name, dropped
):
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = make_edge_case_rows()
    result_df = stage(spark, make_docs_df(spark, rows, lang=["aa"] * len(rows)), folder)
    assert_rows_equal(
        result_df.select("doc_id"), [(n,) for n, _ in rows if n not in dropped]
    )
    assert stage(spark, make_docs_df(spark, [], lang=[]), folder).count() == 0


def test_standalone_language_stage_handles_edge_case_rows_and_empty_input(
    spark, folder
):
    stage = corpus_pipeline.keep_known_languages
    rows = make_edge_case_rows()
    # Add variants to every fold so the words of each edge-case text are in the vocabulary.
    variants = [
        (-1, f"{text}{' ' * n}")
        for _, text in rows
        if text and text.strip()
        for n in range(8)
    ]
    docs_df = make_docs_df(spark, rows + variants, lang=["aa"] * len(rows + variants))
    filtered_df = (
        stage(spark, docs_df, folder)
        .filter("doc_id IS DISTINCT FROM -1")
        .select("doc_id")
    )
    assert_rows_equal(
        filtered_df, [(n,) for n, _ in rows if n not in {None, 1000, 1001, 1002, 1003}]
    )
    assert stage(spark, make_docs_df(spark, [], lang=[]), folder).count() == 0
