import threading
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from stationcast import session
from stationcast.config import HOUR_KEY
from stationcast.errors import ConfigurationError
from stationcast.jobs.datasets import sync_hourly
from stationcast.jobs.importing import import_tables
from stationcast.jobs.ingestion import scan_history, with_station_details
from stationcast.models.learners import get_fit_parallelism
from stationcast.operators import scaling
from stationcast.operators.hourly import hourly_state, join_on_station_hour
from stationcast.operators.records import count_stored_table_violations
from stationcast.plans import datasets, exploration
from stationcast.sources.store import Store
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    jobs_run,
    get_physical_plan,
    collect_sorted_rows,
    settings,
    create_stations_df,
)

CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def test_salted_join_matches_left_join_and_spreads_hot_key(spark):
    skewed_df = spark.range(30_000).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 3 = 1 THEN id END AS key"
    )
    lookup_df = spark.range(0, 30_000, 7).selectExpr("id AS key", "id * 2 AS found")
    with settings(spark, CLUSTER_LIKE_CONF):
        joined_df = scaling.salted_left_join(skewed_df, ["key"], "id", lookup_df)
        assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left"))
        partition_sizes = [
            size
            for _, size in collect_sorted_rows(
                joined_df.groupBy(spark_partition_id()).count()
            )
        ]
    assert max(partition_sizes) < 1.2 * 30_000 / 8


@pytest.mark.parametrize("words", [1, 256, scaling.FILTER_WORDS])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words
):
    monkeypatch.setattr(scaling, "FILTER_WORDS", words)
    matched_ids = [
        row_id
        for (row_id,) in collect_sorted_rows(
            scaling.apply_bloom_filter(spark.range(50_000), spark.range(1000), ["id"])
        )
    ]
    assert matched_ids[:1000] == list(range(1000))
    assert len(matched_ids) == len(set(matched_ids))
    assert len(matched_ids) < 2000 or words == 1


def test_bloom_filter_does_not_shuffle_large_side(spark):
    with settings(spark, CLUSTER_LIKE_CONF):
        plan = get_physical_plan(
            scaling.apply_bloom_filter(spark.range(10**9), spark.range(10**8), ["id"])
        )
    assert "BroadcastHashJoin" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    with settings(spark, CLUSTER_LIKE_CONF):
        numbered_df, row_count = scaling.add_global_row_number(
            spark.range(5000).repartition(3), [desc("id")], "place"
        )
        assert numbered_df.select(spark_partition_id()).distinct().count() == 8
    assert row_count == 5000
    assert collect_sorted_rows(numbered_df) == [
        (row_id, 4999 - row_id) for row_id in range(5000)
    ]


def create_timestamps_df(spark, values):
    return create_df(spark, {"instant": "timestamp"}, [(value,) for value in values])


def test_spans_cover_requested_hours_and_skip_largest_gaps(spark, monkeypatch):
    df = create_timestamps_df(spark, [at(5, 30), at(7), at(30), at(500, 59), None])
    monkeypatch.setattr(scaling, "MAX_SPANS", 2)
    assert scaling.get_covering_spans(df, "instant") == [
        (at(5), at(31)),
        (at(500), at(501)),
    ]
    assert scaling.get_covering_spans(df, "instant", [-3, -1]) == [
        (at(2), at(30)),
        (at(497), at(500)),
    ]
    assert (
        scaling.get_covering_spans(create_timestamps_df(spark, [None]), "instant") == []
    )


def test_out_of_range_timestamps_get_separate_unbounded_spans(spark):
    df = spark.sql(
        "SELECT timestamp_seconds(col) AS instant FROM explode(array(-400000000000, 400000000000))"
    )
    early, in_range, late = scaling.get_covering_spans(
        df.union(create_timestamps_df(spark, [at(5)])), "instant"
    )
    assert (early[0], early[1].year, in_range, late[0].year, late[1]) == (
        None,
        1600,
        (at(5), at(6)),
        9999,
        None,
    )


def test_running_sum_accumulates_across_partitions_per_group(spark):
    df = spark.range(3000).selectExpr("id", "id % 100 = 0 AS rare", "id % 7 AS amount")
    expected_df = df.selectExpr(
        "*",
        "sum(amount) OVER (PARTITION BY rare ORDER BY id)",
        "sum(amount) OVER (PARTITION BY rare)",
    )
    with settings(spark, CLUSTER_LIKE_CONF):
        actual_df = scaling.with_running_sum(
            df, ["rare"], "id", "amount", "so_far", "total"
        )
        assert collect_sorted_rows(
            actual_df, *df.columns, "so_far", "total"
        ) == collect_sorted_rows(expected_df)


def test_station_join_spreads_hot_key_across_partitions(spark, store):
    station_ids = [str(i) for i in range(300)]
    readings_df = spark.range(60_000).selectExpr(
        "string(if(id % 3 = 0, 7, id % 299)) AS station_id",
        f"timestamp_seconds({at(0).timestamp()} + id) AS observed_at",
        "1 AS free_bikes",
        "2 AS empty_slots",
    )
    import_tables(store, create_stations_df(spark, *station_ids), readings_df)
    expected_df = readings_df.join(
        create_stations_df(spark, *station_ids), "station_id"
    ).select("observed_at", "latitude")
    with settings(spark, CLUSTER_LIKE_CONF | {"spark.sql.shuffle.partitions": "30"}):
        for joined_df in (
            with_station_details(readings_df, store),
            scan_history(store, (at(0), at(24))),
        ):
            partition_sizes = sorted(
                size
                for _, size in collect_sorted_rows(
                    joined_df.groupBy(spark_partition_id()).count()
                )
            )
            assert partition_sizes[-1] < 2 * partition_sizes[15]
            assert collect_sorted_rows(
                joined_df, "observed_at", "latitude"
            ) == collect_sorted_rows(expected_df)


def test_labels_and_lags_share_one_sort_and_time_filter_is_pushed_down(spark, tiny_dir):
    with settings(spark, CLUSTER_LIKE_CONF):
        plan = get_physical_plan(datasets.feature_set_vectors(spark, tiny_dir))
    # One shuffle each for the hourly aggregation, the per-station windows and the stations table.
    assert plan.count("Exchange hashpartitioning") == 3
    assert plan.count("Sort [") == 2
    assert "partial_max_by" in plan
    assert "GreaterThanOrEqual(observed_at" in plan


def test_hourly_profile_prunes_unused_columns(spark, tiny_dir):
    plan = get_physical_plan(exploration.hourly_profile(spark, tiny_dir))
    assert "empty_slots" not in plan
    assert "latitude" not in plan


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    assert session.create_scratch_folder(spark).startswith(
        session.get_shared_folder(spark)
    )
    assert session.create_scratch_folder(spark) != session.create_scratch_folder(spark)


def test_cluster_does_not_fall_back_to_local_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        session.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_returns_results_by_key_and_propagates_errors(spark):
    assert session.run_concurrently(
        spark, {"two": spark.range(2).count, "five": spark.range(5).count}
    ) == {
        "two": 2,
        "five": 5,
    }
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(spark, {"broken": lambda: 1 / 0})


def test_fits_that_saturate_cluster_run_sequentially(spark):
    assert get_fit_parallelism(spark, 1000) > 1
    thread_ids = session.run_concurrently(
        spark,
        dict.fromkeys(range(5), threading.get_ident),
        get_fit_parallelism(spark, 10**12),
    )
    assert len(set(thread_ids.values())) == 1


@pytest.mark.parametrize("times_the_cores", [2, 4])
def test_audit_repartitions_by_row_count_before_aggregating(
    spark, monkeypatch, times_the_cores
):
    monkeypatch.setattr(scaling, "ROWS_PER_PART", 100)
    num_partitions = times_the_cores * spark.sparkContext.defaultParallelism
    history_df = spark.range(100 * num_partitions - 1).selectExpr(
        "'a' AS station_id",
        "timestamp_seconds(greatest(id, 2)) AS observed_at",
        "1 AS free_bikes",
        "1 AS empty_slots",
    )
    with settings(spark, CLUSTER_LIKE_CONF):
        audit_df = count_stored_table_violations(
            create_stations_df(spark, "a"), history_df
        )
        plan_before_aggregation = (
            get_physical_plan(audit_df)
            .partition("Range (")[0]
            .rpartition("Aggregate")[2]
        )
        assert f"{num_partitions}), REPARTITION_BY_NUM" in plan_before_aggregation
        assert collect_sorted_rows(
            audit_df.filter("violations > 0"), "rule_name", "violations"
        ) == [("duplicate_key", 2)]


def generate_polled_readings(spark):
    """Generate two days of half-hourly readings for 2,000 synthetic stations with long IDs, in poll order."""
    return spark.range(0, 2000 * 96, 1, 2).selectExpr(
        "md5(string(id % 2000)) AS station_id",
        "timestamp_seconds(id DIV 2000 * 1800) AS observed_at",
        "int(id % 7) AS free_bikes",
        "int(id % 11) AS empty_slots",
    )


def measure_shuffle_bytes(spark, action):
    with settings(spark, CLUSTER_LIKE_CONF), jobs_run(spark) as jobs:
        action()
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    status_store = spark.sparkContext._jsc.sc().statusStore()
    return sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteBytes()
        for stage_id in stage_ids
    )


def make_noop_write(df):
    return df.write.format("noop").mode("overwrite").save


def test_hourly_rebuild_shuffles_less_than_default_hash_partitioning(spark, tmp_path):
    generate_polled_readings(spark).write.parquet(
        str(tmp_path / "availability_history.parquet")
    )
    optimized_store, baseline_store = (
        Store(spark, str(tmp_path / name), str(tmp_path)) for name in ("ours", "plain")
    )
    baseline_bytes = measure_shuffle_bytes(
        spark,
        lambda: baseline_store.hourly.replace(
            hourly_state(baseline_store.history.read())
        ),
    )
    assert (
        measure_shuffle_bytes(spark, lambda: sync_hourly(optimized_store))
        < 0.7 * baseline_bytes
    )
    assert_same_rows(optimized_store.hourly.read(), baseline_store.hourly.read())


def test_read_after_upsert_does_not_shuffle_unchanged_rows(spark, store):
    stored_df = store.hourly.replace(hourly_state(generate_polled_readings(spark)))
    upserted_df = store.hourly.upsert(
        stored_df.filter("station_id < '04'").withColumn("free_bikes", lit(99))
    )
    full_shuffle_bytes = measure_shuffle_bytes(
        spark, make_noop_write(stored_df.repartition(*HOUR_KEY))
    )
    assert (
        measure_shuffle_bytes(spark, make_noop_write(store.hourly.read()))
        < full_shuffle_bytes / 4
    )
    assert_same_rows(
        store.hourly.read(),
        stored_df.filter("station_id >= '04'").unionByName(upserted_df),
    )


def test_join_by_station_day_matches_hourly_left_join_and_shuffles_less(spark, store):
    states_df = store.hourly.replace(hourly_state(generate_polled_readings(spark)))
    lookup_df = states_df.filter("free_bikes > 0").select(
        *HOUR_KEY, col("empty_slots").alias("found")
    )
    optimized_df = join_on_station_hour(states_df, lookup_df)
    baseline_df = states_df.join(lookup_df, HOUR_KEY, "left")
    assert measure_shuffle_bytes(
        spark, make_noop_write(optimized_df)
    ) < 0.8 * measure_shuffle_bytes(spark, make_noop_write(baseline_df))
    assert_same_rows(optimized_df, baseline_df)
