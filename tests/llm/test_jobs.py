"""Tests for the corpus jobs' output schemas, query plans and CLI, using the sample data."""

import re
from functools import partial

import pytest
from pyspark.sql.functions import col

from starcast.llm.__main__ import JOBS, main
from starcast.llm.corpus import read_table
from starcast.llm.licenses import scan_licenses
from starcast.llm.token_store import TokenStore
from starcast.runtime import run_concurrently
from starcast.sources.outputs import OutputFolder
from tests.support.plans import faults

EXPECTED_SCHEMAS = {
    "embedding_neighbours": "query_id:bigint,rank:int,vec_id:bigint,score:double",
    "highest_inner_products": "query_id:bigint,rank:int,vec_id:bigint,score:bigint",
    "contrastive_triplets": "anchor_id:bigint,positive_id:bigint,rank:int,negative_id:bigint,positive_score:bigint,"
    "negative_score:bigint",
    "shared_conversation_prefixes": "conv_id:bigint,depth:bigint,parent_conv_id:bigint,n_convs:bigint,"
    "n_children:bigint,n_leaves:bigint,saved_tokens:bigint",
    "document_quality": "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    "repeated_passage_removal": "doc_id:bigint,n_words:bigint,n_removed:bigint,kept_sha256:string",
    "boilerplate_line_removal": "doc_id:bigint,text:string,n_lines_removed:int",
    "token_store_export": "doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint",
    "near_duplicate_groups": "doc_id:bigint,fingerprint:string,component_id:bigint",
    "contaminated_documents": "doc_id:bigint,item_id:bigint,coverage:double,n_tiles:int",
    "pseudonymised_documents": "doc_id:bigint,text:string,n_pseudonyms:int",
    "sequence_packing": "doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,"
    "sequence_id:bigint,offset:bigint",
    "licenses": "doc_id:bigint,path:string,license:string,cosine:double,inherited_from:bigint,mentioned:string",
}


def licenses(spark, folder):
    return scan_licenses(
        read_table(spark, folder, "documents").withColumn("path", col("source"))
    )


@pytest.fixture(scope="module")
def runs(spark, recorder, sample_root):
    def run_job(name: str) -> tuple:
        with recorder.recording() as plans:
            result_df = JOBS.get(name, licenses)(spark, str(sample_root / "sf0.001"))
            return result_df.schema.simpleString(), result_df.collect(), plans

    return dict(
        zip(
            EXPECTED_SCHEMAS,
            run_concurrently(
                spark, *[partial(run_job, name) for name in EXPECTED_SCHEMAS]
            ),
        )
    )


@pytest.mark.parametrize("name", EXPECTED_SCHEMAS)
def test_job_has_expected_schema_and_no_plan_violations(runs, name):
    schema, rows, plans = runs[name]
    assert schema == f"struct<{EXPECTED_SCHEMAS[name]}>" and rows
    assert not any(map(faults, plans))


@pytest.mark.parametrize(
    "name", ["boilerplate_line_removal", "pseudonymised_documents", "licenses"]
)
def test_native_operators_do_not_use_python_workers(runs, name):
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", "".join(runs[name][2]))


def test_fingerprints_are_16_digit_hex_strings(runs):
    assert all(
        re.fullmatch("[0-9a-f]{16}", row.fingerprint)
        for row in runs["near_duplicate_groups"][1]
    )


def test_cli_writes_result_and_token_store(spark, runs, sample_root, tmp_path):
    main(
        [
            "token_store_export",
            "--input",
            str(sample_root / "sf0.001"),
            "--output",
            str(tmp_path),
        ]
    )
    result = (
        OutputFolder(spark, str(tmp_path))
        .read_table("results/token_store_export")
        .collect()
    )
    assert sorted(result) == sorted(runs["token_store_export"][1])
    assert TokenStore(spark, str(tmp_path / "tokens")).index().count() == len(result)


def test_cli_requires_key_for_pseudonymisation(spark, tmp_path):
    with pytest.raises(SystemExit):
        main(
            [
                "pseudonymised_documents",
                "--input",
                str(tmp_path),
                "--output",
                str(tmp_path),
            ]
        )
