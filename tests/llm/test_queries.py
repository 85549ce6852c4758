"""Test the corpus queries against reference SQL and check each pipeline stage."""

import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.helpers import (
    create_arrow_table,
    assert_same_rows,
    collect_rows,
    sample_dir,
    read_table_rows,
    collect_sorted_tuples,
)
from tests.llm.corpora import documents, lower_ascii, edge_case_rows, split_words
from trackflow.llm import queries, queries_sql
from trackflow.llm.simhash import find_near_duplicates
from trackflow.sources.datasets import write_and_reload

REFERENCE_SQL = {
    queries.scan_secrets: queries_sql.STRONG_SECRET_FINDINGS,
    queries.apply_quality_rules: queries_sql.TEXT_MEASURES,
    queries.score_with_language_model: queries_sql.UNIGRAM_SCORES,
    queries.mix_sources: queries_sql.SOURCE_SIZES,
    queries.archive_pages: queries_sql.ARCHIVED_PAGES,
    queries.group_exact_duplicates: queries_sql.EXACT_DUPLICATE_GROUPS,
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write the smallest sample tables, adding edge-case documents and duplicate pages."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {}
    for name in queries.TABLES:
        tables[name] = read_table_rows(sample_dir("sf0.001"), name)
    tables["documents"] += [
        {"doc_id": 1000 + n, "text": row[1], "source": row[2]}
        for n, row in enumerate(edge_case_rows())
    ]
    tables["pages"] += [
        {**page, "page_id": 1000 + n}
        for n, page in enumerate([*tables["pages"][:3], {}, {}] * 2)
    ]
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(rows, queries.TABLES[name]),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    with duckdb.connect() as connection:
        for name in queries.TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        held_out_ids = [
            doc_id for doc_id in range(2000) if zlib.crc32(b"%d" % doc_id) % 5 == 1
        ]
        connection.register("held_out_ids", pa.table({"doc_id": held_out_ids}))
        result = connection.execute(REFERENCE_SQL[query])
        columns = [column[0] for column in result.description]
        expected = [dict(zip(columns, row)) for row in result.fetchall()]
    actual_df = query(spark, data_dir)
    assert actual_df.columns[: len(columns)] == columns
    assert_same_rows(collect_rows(actual_df.select(columns)), expected)


def test_each_pipeline_stage_transforms_corpus(spark, data_dir, tmp_path):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_table_rows(data_dir, "documents")
    ]
    high_quality_ids = {
        row["doc_id"] for row in read_table_rows(data_dir, "labels") if row["quality"]
    }
    original = max(
        (row for row in rows if row[0] in high_quality_ids), key=lambda row: len(row[1])
    )
    duplicates = [
        original,
        (None, original[1], None),
        (2000, original[1], None),
        (2001, f"{original[1]} ok", "a"),
    ]
    stage_dfs = [documents(spark, [*rows, *duplicates, *edge_case_rows()])]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            write_and_reload(
                stage(spark, stage_dfs[-1], data_dir), f"{tmp_path}/{name}.parquet"
            )
        )
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, filtered, exact_deduped, near_deduped, mixed = (
        collect_sorted_tuples(df, "doc_id", "text") for df in stage_dfs[:-1]
    )

    assert (
        set(raw) > set(filtered) > set(exact_deduped) > set(near_deduped) > set(mixed)
    )
    assert sorted(lower_ascii(text) for _, text in exact_deduped) == sorted(
        {lower_ascii(text) for _, text in filtered}
    )
    assert {2000, 2001} <= set(dict(exact_deduped)) and 2001 not in dict(near_deduped)
    assert (
        find_near_duplicates(stage_dfs[3]).filter("doc_id != component_id").count() == 0
    )
    words_before, words_after = (
        sum(len(split_words(text)) for _, text in stage_rows)
        for stage_rows in (near_deduped, mixed)
    )
    assert 0.5 * words_before < words_after <= words_before and len(set(mixed)) < len(
        mixed
    )
    assert collect_sorted_tuples(
        stage_dfs[-1].filter("sample = 1 AND round_trip"), "doc_id"
    ) == [row[:1] for row in mixed]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    for name, schema in queries.TABLES.items():
        pq.write_table(create_arrow_table([], schema), tmp_path / f"{name}.parquet")
    tokens_df = corpus_pipeline.run(spark, str(tmp_path))
    assert "token_ids" in tokens_df.columns and tokens_df.count() == 0
