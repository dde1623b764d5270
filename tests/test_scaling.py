"""Tests for query plan properties and helper behavior that only matter at scale."""

import re
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from plaintscope.operators import dashboard, quality, risk
from plaintscope.operators.keyed import anti_join
from plaintscope.operators.lookup import broadcast_if_small, lookup_join
from plaintscope.operators.membership import split_by_keys
from plaintscope.operators.ordered import with_running_totals
from plaintscope.queries import dashboard as dashboard_queries
from plaintscope.queries import (
    deliveries,
    ingest,
    monitoring,
    relief,
    reports,
    risks,
    samples,
)
from plaintscope.runtime import scratch
from plaintscope.runtime.session import create_child_session, run_concurrently
from plaintscope.sources.catalog import load
from plaintscope.sources.tables import ComplaintTable, write_table
from tests.builders import complaint, feed, make_input_df
from tests.comparing import assert_same_rows
from tests.faults import simulate_executor_loss


def get_final_plan(df):
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.sub(r"(?m)^([ :]*)\+- == Initial Plan ==(\n\1  .*)*", "", plan)


@pytest.fixture(autouse=True)
def unabridged_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})


def largest_task_share(df):
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    facts_df = spark.range(900).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(400).selectExpr("id DIV 2 AS key", "id AS found")
    salted_df = lookup_join(facts_df, lookup_df, "key", how, spread_by=["id"])
    assert_same_rows(salted_df, facts_df.join(lookup_df, "key", how))


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_salted_join_distributes_hot_key_across_partitions(spark, as_if_large, hot_key):
    facts_df = spark.range(9000).selectExpr(
        "id", f"if(id % 3 > 0, {hot_key}, id) AS key"
    )
    lookup_df = spark.range(9000).selectExpr("id AS key", "id AS found")
    assert (
        largest_task_share(lookup_join(facts_df, lookup_df, "key", spread_by=["id"]))
        < 0.25
    )


def test_broadcast_depends_on_measured_size(spark, as_if_large, configure):
    configure({"spark.plaintscope.maxBroadcastBytes": "10000"})
    for row_count, is_broadcast in ((10, True), (1000, False)):
        joined_df = spark.range(5000).join(
            broadcast_if_small(spark.range(row_count)), "id"
        )
        assert ("BroadcastHashJoin" in get_final_plan(joined_df)) == is_broadcast


def test_anti_join_prefilters_to_candidate_matches(spark, as_if_large):
    df = spark.range(50_000)
    keys_df = spark.range(0, 50_000, 25)
    unmatched_df, candidates_df = split_by_keys(df, keys_df, "id")
    assert 2000 <= candidates_df.count() == 50_000 - unmatched_df.count() < 2500
    assert "Exchange hashpartitioning" not in get_final_plan(unmatched_df)
    assert_same_rows(anti_join(df, keys_df, "id"), df.filter("id % 25 > 0"))


def test_small_batch_lookup_does_not_shuffle_snapshot(
    spark, tmp_path, as_if_large, configure
):
    configure({"spark.plaintscope.maxBroadcastBytes": "1000"})
    table = ComplaintTable(spark, tmp_path)
    table.replace(
        make_input_df(
            spark, "complaints", [complaint(n, issue="bulk") for n in range(900)]
        )
    )
    for issue, changed_count in (("first", 600), ("second", 300)):
        table.put(
            make_input_df(
                spark,
                "complaints",
                [complaint(n, issue=issue) for n in range(changed_count)],
            )
        )

    matched_df = table.read(
        among=make_input_df(spark, "complaints", map(complaint, (5, 305, 605, 905)))
    )
    assert_same_rows(matched_df.select("issue"), [("second",), ("first",), ("bulk",)])
    assert "hashpartitioning" not in get_final_plan(matched_df).split("FileScan")[0]


def test_valid_and_rejected_outputs_do_not_reshuffle_feed(spark, odd_data, as_if_large):
    raw_df = load(spark, odd_data, "complaint_feed")
    validated_df = quality.with_rejection_reason(raw_df)
    output_dfs = [
        validated_df.filter(f"reason IS {null_check}")
        for null_check in ("NULL", "NOT NULL")
    ]
    assert not any(
        "Exchange hashpartitioning" in get_final_plan(df) for df in output_dfs
    )
    assert sum(df.count() for df in output_dfs) == raw_df.count()


def test_profiling_does_not_use_long_values_as_shuffle_keys(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(
        quality, "materialize", lambda df: plans.append(get_final_plan(df)) or df
    )
    suffixes = ["\U0001f4b3", "\uff21"] * 2 + ["a", ""]
    feed_rows = feed(
        *({"consumer_complaint_narrative": "x" * 64 + suffix} for suffix in suffixes)
    )
    profile_df = quality.profile_columns(
        make_input_df(spark, "complaint_feed", feed_rows)
    )
    narrative_stats = profile_df.filter(
        "column_name = 'consumer_complaint_narrative'"
    ).first()
    assert narrative_stats[1:] == (6, 0, 4, 65, "x" * 64 + "\uff21", 2)
    assert not re.search(
        r"hashpartitioning\([^)]*value", "".join([*plans, get_final_plan(profile_df)])
    )


def test_running_totals_distribute_single_group_across_partitions(spark, as_if_large):
    df = spark.range(1, 4001).selectExpr(
        "string(NULL) AS group", "1 / id AS score", "id AS n"
    )
    totals_df = with_running_totals(df, ["group"], desc("score"), ["n"])
    assert (
        totals_df.filter("n_so_far = n * (n + 1) / 2 AND n_total = 8002000").count()
        == 4000
    )
    assert largest_task_share(totals_df) < 0.6


@pytest.mark.parametrize(
    "query", [ingest.clean_complaints, monitoring.label_predictions]
)
def test_keys_are_partially_deduplicated_before_shuffle(spark, tiny_data, query):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_final_plan(query(spark, tiny_data))
    )


@pytest.mark.parametrize(
    "query",
    [
        dashboard_queries.filter_view,
        monitoring.compare_model_versions,
        monitoring.roc_auc,
        relief.relief_rates,
        reports.exposure_adjusted_rates,
        reports.routing_backlog,
        risks.company_emerging_risks,
        risks.risk_score_history,
    ],
)
def test_plans_avoid_cross_joins_and_python_udfs(spark, tiny_data, query):
    assert not re.search(
        "Cartesian|NestedLoop|Python|MapIn", get_final_plan(query(spark, tiny_data))
    )


@pytest.mark.parametrize(
    "query", [samples.stable_sample, relief.cap_rows, relief.stratified_split]
)
def test_samples_and_splits_do_not_sort_or_shuffle(spark, tiny_data, query):
    assert not re.search(
        "Exchange|Sort|TakeOrdered", get_final_plan(query(spark, tiny_data))
    )


@pytest.mark.parametrize("query", [relief.one_hot, dashboard_queries.top_companies])
def test_salted_join_preserves_column_pruning(spark, tiny_data, as_if_large, query):
    plan = get_final_plan(query(spark, tiny_data))
    assert "_salt" in plan and "narrative" not in plan


def test_feature_lookups_reuse_single_broadcast(spark, tiny_data):
    plan = get_final_plan(relief.one_hot(spark, tiny_data))
    assert (plan.count("BroadcastHashJoin"), plan.count("ReusedExchange")) == (8, 7)


def test_has_narrative_flag_does_not_shuffle_narrative_text(spark, tiny_data):
    cleaned_df = ingest.clean_complaints(spark, tiny_data).select(
        "complaint_id", "has_narrative"
    )
    post_shuffle_plan = get_final_plan(cleaned_df).split("Exchange")[0]
    assert not re.search(r"\bnarrative", post_shuffle_plan)


def test_cleaning_codegen_stays_below_jit_method_size_limit(
    spark, tiny_data, configure, capsys
):
    configure({"spark.sql.adaptive.enabled": "false"})
    ingest.received_since(spark, tiny_data).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000


def test_emerging_risks_scans_once_with_column_pruning_and_date_pushdown(
    spark, small_data
):
    (scan,) = re.findall(
        "FileScan.*", get_final_plan(risks.emerging_risks(spark, small_data))
    )
    assert "GreaterThanOrEqual(date_received,2026-01-02)" in scan
    assert scan.endswith(
        "<date_received:date,product:string,issue:string,timely_response:string>"
    )


def test_date_filters_prune_month_partitions(spark, odd_data, tmp_path):
    table_df = write_table(load(spark, odd_data, "complaints"), tmp_path)
    filtered_df = dashboard.filter_view(
        table_df, ["Card"], [], ["2025-02-14", "2025-03-02"]
    )
    plan = get_final_plan(filtered_df)
    assert re.search(r"PartitionFilters: [^\]]*>= 2025-02[^\]]*<= 2025-03", plan)
    assert "EqualTo(product,Card)" in plan
    assert re.search(
        r"PartitionFilters: [^\]]*>= 2025-01",
        get_final_plan(risk.emerging_risks(table_df)),
    )


@pytest.mark.parametrize(
    "query",
    [
        deliveries.response_transitions,
        ingest.duplicate_keys,
        monitoring.performance_drift,
        monitoring.threshold_curve,
        samples.merge_sample,
    ],
)
def test_result_survives_executor_loss(spark, odd_data, query):
    result_df = query(spark, odd_data)
    expected = result_df.collect()
    simulate_executor_loss(spark)
    assert_same_rows(result_df.collect(), expected)


def test_scratch_space_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    assert scratch.new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    cluster_session = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(cluster_session)


def test_child_session_inherits_config_without_modifying_parent(spark, configure):
    configure({"spark.sql.shuffle.partitions": "3"})
    child_session = create_child_session(
        spark, {"spark.sql.shuffle.partitions": "5", "spark.example": "child"}
    )
    assert child_session.conf.get("spark.sql.shuffle.partitions") == "3"
    assert child_session.conf.get("spark.example") == "child"
    assert spark.conf.get("spark.example", None) is None


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
