"""Tests that each corpus pipeline stage removes exactly the injected data it targets."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from starcast.llm.corpus import read_table
from starcast.runtime import materialise
from tests.llm.conftest import CONFLICTING_COLUMNS, make_random_text

TEXT, NUMBER = pa.string(), pa.int64()
FOOTER = "Subscribe to our made-up newsletter today"
CLEAN_DOCUMENTS = {doc_id: make_random_text(doc_id, 120) for doc_id in range(120)}


def write_corpus(data_dir, corpus: list[tuple]) -> str:
    tables = {
        "documents": (
            {
                "doc_id": NUMBER,
                "text": TEXT,
                "lang": TEXT,
                "source": TEXT,
                "n_chars": NUMBER,
                "score": TEXT,
            },
            [
                (
                    doc_id,
                    text,
                    None,
                    "web",
                    None if text is None else len(text),
                    "clash",
                )
                for doc_id, text in corpus
            ],
        ),
        "labels": (
            {"doc_id": NUMBER, "quality": NUMBER},
            [(doc_id, 1) for doc_id in range(70)] + [(None, None)],
        ),
        "benchmark": (
            {"item_id": NUMBER, "text": TEXT},
            [(1, make_random_text(900, 30)), (2, None)],
        ),
    }
    for name, (schema, rows) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(schema, row)) for row in rows], pa.schema(schema)
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_only_targeted_data(spark, tmp_path):
    # Uppercase texts simulate low-quality documents.
    low_quality_docs = {
        doc_id: make_random_text(doc_id, 120).upper() for doc_id in range(200, 230)
    }
    injected_docs = {
        300: CLEAN_DOCUMENTS[1],
        301: CLEAN_DOCUMENTS[2].replace("ka ", "Ka "),
        400: f"{make_random_text(400, 200)} {make_random_text(900, 30)}",
    }
    docs_with_footer = {
        doc_id: f"{CLEAN_DOCUMENTS[doc_id]}\n{FOOTER}" for doc_id in range(10)
    }
    corpus = [
        *(
            CLEAN_DOCUMENTS | docs_with_footer | low_quality_docs | injected_docs
        ).items(),
        (50, CLEAN_DOCUMENTS[50]),
        (None, "no id"),
    ]
    data_dir = write_corpus(tmp_path, corpus)

    docs_df, doc_ids_per_stage = read_table(spark, data_dir, "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialise(stage(spark, docs_df, data_dir))
        assert (
            result_df.dtypes == docs_df.dtypes
            and result_df.where("n_chars <> length(text)").isEmpty()
        )
        docs_df = result_df
        doc_ids_per_stage.append(sorted(row.doc_id for row in docs_df.collect()))
    assert doc_ids_per_stage == [
        [*CLEAN_DOCUMENTS, *injected_docs],
        [*CLEAN_DOCUMENTS, *injected_docs],
        [*CLEAN_DOCUMENTS, 400],
        [*CLEAN_DOCUMENTS],
    ]
    assert dict(docs_df.select("doc_id", "text").collect()) == CLEAN_DOCUMENTS | {
        0: docs_with_footer[0]
    }
    pieces = corpus_pipeline.pack_sequences(spark, docs_df, data_dir).collect()
    assert (
        sorted(row.doc_id for row in pieces) == [*CLEAN_DOCUMENTS]
        and max(row.offset + row.length for row in pieces) <= 2048
    )


def test_all_stages_handle_edge_case_rows_long_texts_and_conflicting_columns(
    spark, tmp_path, documents, odd_rows
):
    footer_only_rows = [(doc_id, FOOTER) for doc_id in range(2000, 2010)]
    data_dir, docs_df = write_corpus(tmp_path, []), documents(
        odd_rows + footer_only_rows
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialise(stage(spark, docs_df, data_dir))
        assert docs_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    rows_by_id = {row.doc_id: row for row in docs_df.collect()}
    assert sorted(rows_by_id) == [-(2**63), 1001, *range(1004, 1010), 2000]
    assert all(
        row[name] == name
        for row in rows_by_id.values()
        for name in CONFLICTING_COLUMNS[1:]
    )
    assert rows_by_id[1006].text == dict(odd_rows)[1006]
    pieces = corpus_pipeline.pack_sequences(spark, docs_df, data_dir).collect()
    assert {row.doc_id for row in pieces} == set(rows_by_id) and sum(
        row.doc_id == 1006 for row in pieces
    ) > 10


@pytest.mark.parametrize(
    ("corpus", "survivors"), [([], []), ([(1, None), (2, ""), (None, None)], [1])]
)
def test_pipeline_handles_empty_and_null_input(spark, tmp_path, corpus, survivors):
    assert [
        row.doc_id
        for row in corpus_pipeline.run(spark, write_corpus(tmp_path, corpus)).collect()
    ] == survivors
