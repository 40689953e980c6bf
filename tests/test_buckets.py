"""Test that merges and builds avoid shuffling large tables and return the same rows as plain joins."""

from __future__ import annotations

import re

import pytest

from tests.support import (
    assert_same_rows,
    get_physical_plan,
    read_csv_files,
    collect_sorted_rows,
)
from wavetally import Study, current_release, schemas
from wavetally import study as studies
from wavetally.operators import joins, ranks
from wavetally.operators.colocation import ColocatedLookup
from wavetally.operators.micro import microdata
from wavetally.plans.delivery import publish_delivery
from wavetally.plans.documents import data_table_names
from wavetally.plans.microdata import merge_uploads
from wavetally.sources import buckets
from wavetally.sources.buckets import BucketSpec
from wavetally.sources.releases import Draft

TABLE = "micro_student_2025"


def make_microdata(spark, n_rows, respondent_id_expr, value):
    """Generate microdata with three indicators. ``respondent_id_expr`` is a SQL expression over the row ``id``."""
    return spark.range(n_rows, numPartitions=3).selectExpr(
        *(
            "2025 AS survey_year",
            "'student' AS respondent",
            f"string({respondent_id_expr}) AS respondent_id",
            "7L AS school_id",
        ),
        *(
            "concat('ITEM_', id % 3) AS indicator_id",
            f"double({value}) AS value",
            "'a,\"b\"\\n' AS missing_fix",
        ),
        *("1 AS region_code", "double(NULL) AS enrollment_denominator"),
    )


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every table written to a draft, keyed by table name."""
    plans, original_write = {}, Draft.write

    def write_spy(draft, name, table, *args, **kwargs):
        plans[name] = table._jdf.queryExecution().executedPlan().toString()
        original_write(draft, name, table, *args, **kwargs)

    monkeypatch.setattr(Draft, "write", write_spy)
    return plans


def merge(stored_df, bucket_spec, uploads_df, folder, format="parquet"):
    """Upsert uploads into a stored table, check the rows and report against plain joins, and return the release."""
    draft = Draft(stored_df.sparkSession, str(folder))
    draft.write(TABLE, stored_df, format, buckets=bucket_spec)
    report_df = merge_uploads(uploads_df, draft.publish().root)
    release = current_release(stored_df.sparkSession, draft.root)
    join_keys = list(schemas.ANSWER_KEY)
    assert_same_rows(
        release.read(TABLE),
        uploads_df.unionByName(stored_df.join(uploads_df, join_keys, "anti")),
    )
    assert (
        report_df.groupBy().sum("n_updated").first()[0]
        == uploads_df.join(stored_df, join_keys, "semi").count()
        > 0
    )
    return release


@pytest.mark.parametrize(("format", "max_hashed"), [("parquet", 10**6), ("csv", 0)])
def test_merge_does_not_shuffle_or_checkpoint_stored_rows(
    spark, tmp_path, monkeypatch, written_plans, format, max_hashed
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(buckets, "MAX_HASHED_ROWS", max_hashed)
    stored_df = make_microdata(spark, 3_000, "nullif(id div 4, 5)", value=1)
    uploads_df = make_microdata(spark, 400, "id * 3", value=2)
    release = merge(
        stored_df, BucketSpec("respondent_id", 5), uploads_df, tmp_path, format
    )

    plan = written_plans[TABLE]
    plan_above_scan, scan = plan.split("FileScan", 1)
    assert "Bucketed: true" in scan.splitlines()[0]
    assert "Exchange" not in plan_above_scan and not re.search(
        "ExistingRDD|Broadcast", plan
    )
    assert release.buckets(TABLE).count == 5 and not spark.catalog.listTables(
        pattern="wavetally_*"
    )
    if format == "csv":
        assert read_csv_files(release.folders(TABLE)[0])[0] == schemas.MICRO.names
    assert merge_uploads(uploads_df, release.root).where("n_inserted > 0").isEmpty()


def test_skewed_buckets_are_joined_separately(
    spark, tmp_path, monkeypatch, written_plans
):
    monkeypatch.setattr(buckets, "MIN_CROWDED_BYTES", 0)
    stored_df = make_microdata(
        spark, 6_000, "CASE WHEN id < 2000 THEN 0 WHEN id >= 4000 THEN id END", value=1
    )
    bucket_spec = BucketSpec("respondent_id", 8)
    release = merge(
        stored_df,
        bucket_spec,
        make_microdata(spark, 700, "id * 10", value=2),
        tmp_path,
        "csv",
    )
    skewed_buckets = collect_sorted_rows(
        stored_df.where("respondent_id IS NULL OR respondent_id = 0").selectExpr(
            f"{bucket_spec.number} AS bucket"
        )
    )
    assert bucket_spec.crowded(spark, release.folders(TABLE)[0]) == sorted(
        {bucket_id for (bucket_id,) in skewed_buckets}
    )
    assert (
        "ShuffledHashJoin" in written_plans[TABLE]
        and "BroadcastHashJoin" in written_plans[TABLE]
    )


@pytest.mark.parametrize(
    "layout",
    [None, BucketSpec("respondent_id", 1, 90)],
    ids=["without buckets", "outgrown"],
)
def test_merge_rebuckets_table_with_missing_or_too_few_buckets(
    spark, tmp_path, monkeypatch, layout
):
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 100)
    release = merge(
        make_microdata(spark, 90, "id", value=1),
        layout,
        make_microdata(spark, 500, "id * 4", value=2),
        tmp_path,
    )
    assert release.buckets(TABLE) == BucketSpec("respondent_id", 6, 590)


def test_colocated_join_avoids_shuffle_and_partition_skew_with_hot_key(spark):
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN id % 500 END AS school"
    )
    skewed_df = spark.range(6_400, numPartitions=16).selectExpr(
        "id AS lane", key_expr, "id % 2 AS wave"
    )
    lookup_df = spark.range(700).selectExpr(
        "id div 2 AS school", "id % 2 AS wave", "id AS found"
    )
    joined_df = ColocatedLookup(lookup_df, ["school", "wave"]).join(skewed_df)
    assert "Exchange" not in get_physical_plan(joined_df)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, ["school", "wave"], "left"))
    assert (
        collect_sorted_rows(
            joined_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count(),
            "count",
        )
        == [(800,)] * 8
    )


def test_colocated_table_is_not_broadcast_even_when_small(spark, monkeypatch):
    plans, original_store = [], ColocatedLookup._store

    def store_spy(lookup, df, bucket_spec):
        plans.append(get_physical_plan(df))
        return original_store(lookup, df, bucket_spec)

    monkeypatch.setattr(ColocatedLookup, "_store", store_spy)
    lookup_df = spark.range(100).selectExpr("id AS school", "-id AS found")
    ColocatedLookup(lookup_df, ["school"]).join(
        spark.range(500).selectExpr("id % 120 AS school")
    )
    assert re.findall(r"(\w+Join) \[school", "".join(plans)) == ["SortMergeJoin"]


def test_full_scale_build_shuffles_forms_once_and_produces_same_tables(
    study, published, tmp_path, monkeypatch, written_plans
):
    for module, threshold_name, value in (
        (joins, "MAX_BROADCAST_ROWS", 0),
        (buckets, "ROWS_PER_BUCKET", 10),
        (buckets, "FEW_ROWS", 0),
        (studies, "MAX_BYTES_TO_COUNT", 0),
        (ranks, "MAX_ROWS_PER_SORT", 50),
    ):
        monkeypatch.setattr(module, threshold_name, value)
    join_calls = []
    original_join = ColocatedLookup.join
    monkeypatch.setattr(
        ColocatedLookup,
        "join",
        lambda lookup, df: join_calls.append(df) or original_join(lookup, df),
    )

    large_study = Study(study.sources)
    delivery = publish_delivery(large_study, str(tmp_path))
    assert len(join_calls) == 8
    micro_plans = [
        plan for name, plan in written_plans.items() if name.startswith("micro_")
    ]
    assert [plan.count("Exchange hashpartitioning") for plan in micro_plans] == [1] * 8
    assert "Exchange hashpartitioning" not in get_physical_plan(
        large_study.stored_tally(large_study.items()).whole
    )
    for name in (*data_table_names(published), "school_conflicts"):
        actual, expected = (
            sorted(read_csv_files(release.folders(name)[0])[1])
            for release in (delivery, published)
        )
        assert actual == expected, name

    sample_items = large_study.items()[3::4]
    assert any(not item.is_personal for item in sample_items)
    assert_same_rows(
        microdata(large_study.located_forms(sample_items), sample_items),
        study.microdata(sample_items),
    )
    assert len(join_calls) == 8
