"""Single entry point for all preparation jobs. Stage outputs are persisted so that an interrupted run can resume."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from starcast.operators.tabulation import union_with_label
from starcast.plans.businesses import preparation
from starcast.plans.reviews.sentiment import business_tip_sentiment
from starcast.plans.users.deviation import reviewer_deviation
from starcast.runtime import run_concurrently
from starcast.sources.outputs import OutputFolder
from starcast.sources.tables import RawTables

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Stage:
    """A pipeline stage. ``build`` receives the raw tables, the output folder and the ``earlier`` stages' outputs."""

    build: Callable[..., DataFrame]
    raw: Sequence[str] = ()
    earlier: Sequence[str] = ()
    key: str = "business_id"


# Independent stages run concurrently.
STAGES = {
    "combined_business_table": Stage(
        preparation.combine, raw=("business_train", "business_test")
    ),
    "business_weekly_hours": Stage(
        preparation.measure_hours, raw=("business_train", "business_test")
    ),
    "missing_hours_imputation": Stage(
        lambda tables, outputs, combined, hours: preparation.impute_hours(
            combined, outputs
        ),
        earlier=("combined_business_table", "business_weekly_hours"),
    ),
    "checkin_totals": Stage(preparation.total_checkins, raw=("checkins",)),
    "clean_business_attributes": Stage(
        preparation.clean_attributes, raw=("business_train", "attributes_train")
    ),
    "business_feature_table": Stage(
        lambda tables, outputs, *upstream_dfs: preparation.assemble_features(
            tables, *upstream_dfs
        ),
        raw=("attributes_test", "tips"),
        earlier=(
            "combined_business_table",
            "missing_hours_imputation",
            "checkin_totals",
            "clean_business_attributes",
        ),
    ),
    "reviewer_deviation": Stage(
        lambda tables, outputs: reviewer_deviation(
            tables.spark, tables.folder, str(outputs.root)
        ),
        raw=("reviewers", "review_train", "business_train"),
        key="user_id",
    ),
    "business_tip_sentiment": Stage(
        lambda tables, outputs: business_tip_sentiment(tables.spark, tables.folder),
        raw=("tips", "sentiment_lexicon", "stop_words"),
    ),
}


def _load_or_build_stage(
    name: str, tables: RawTables, outputs: OutputFolder
) -> DataFrame:
    """Return a stage's persisted output, building it first if it is missing, incomplete or its inputs have changed."""
    stage = STAGES[name]
    inputs = {table: tables.fingerprint(table) for table in stage.raw}
    inputs |= {upstream: str(outputs.location(upstream)) for upstream in stage.earlier}
    if outputs.has(name) and outputs.manifest(name).get("inputs") == inputs:
        log.info("Skipping %s, which is up to date.", name)
        return outputs.read_table(name)
    result = stage.build(tables, outputs, *map(outputs.read_table, stage.earlier))
    return outputs.write_table(name, result, inputs=inputs)


def resumable_preparation_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stage: str | None = None,
) -> DataFrame:
    """Run all stages (or only ``stage``), skipping up-to-date ones, and return row and distinct ID counts per output."""
    if stage is not None and stage not in STAGES:
        raise ValueError(
            f"There is no stage {stage}. The stages are: {', '.join(STAGES)}."
        )
    tables = RawTables(spark, data_dir)
    outputs = OutputFolder(spark, out_dir)
    names = list(STAGES) if stage is None else [stage]
    tables.check(sorted({table for name in names for table in STAGES[name].raw}))
    completed = {}
    while pending := [name for name in names if name not in completed]:
        ready = [
            name
            for name in pending
            if not set(STAGES[name].earlier).intersection(pending)
        ]
        completed |= zip(
            ready,
            run_concurrently(
                spark,
                *[
                    partial(_load_or_build_stage, name, tables, outputs)
                    for name in ready
                ],
            ),
        )
    return union_with_label(
        "stage",
        {
            name: table.agg(
                count("*").alias("n_rows"),
                count_distinct(STAGES[name].key).alias("n_ids"),
            )
            for name, table in completed.items()
        },
    )
