"""Tests for code paths specific to large or skewed data, and for query plan optimizations needed at scale."""

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from jsoncells.operators import (
    components,
    history,
    joins,
    ranking,
    similarity,
    sketches,
)
from jsoncells.plans import incremental
from jsoncells.sources.datasets import read_table, table_path
from jsoncells.sources.tables import CellTable, KeyedTable
from jsoncells.workspace import checkpoint
from tests.support import brute_force as bf
from tests.support.data import QUERIES, assert_same_rows, result

EDGE_SCHEMA = "author string, link string"


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def max_partition_size(df):
    return max(size for _, size in df.groupBy(F.spark_partition_id()).count().collect())


@pytest.mark.parametrize(
    "name",
    [
        "audit_content_keys",
        "author_name_variants",
        "equivalent_records",
        "erase_authors",
        "file_import_audit",
        "incremental_flatten",
        "rank_authors_and_links",
        "refresh_author_counts",
        "rekey_tables",
        "route_by_rules",
        "schema_drift",
        "select_rows_by_cells",
        "sharded_count_report",
        "stream_count_by_field",
        "validate_files",
    ],
)
def test_results_unchanged_with_salting_and_no_broadcasts(
    spark, odd, as_if_large, name
):
    assert_same_rows(QUERIES[name](spark, odd.folder).collect(), bf.EXPECTED[name](odd))


@pytest.mark.parametrize(
    "name", ["flatten_and_route", "flatten_in_place", "refresh_author_counts"]
)
def test_results_unchanged_when_cached_blocks_are_evicted_before_each_write(
    spark, odd, monkeypatch, name
):
    original_append = KeyedTable.append
    evicted_rdd_ids = []
    block_manager_master = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().master()
    )

    def evict_then_append(self, df):
        for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
            block_manager_master.removeRdd(rdd_id, True)
            evicted_rdd_ids.append(rdd_id)
        original_append(self, df)

    monkeypatch.setattr(KeyedTable, "append", evict_then_append)
    assert_same_rows(QUERIES[name](spark, odd.folder).collect(), bf.EXPECTED[name](odd))
    assert evicted_rdd_ids


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    left_df = spark.range(300).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS k", "id"
    )
    right_df = spark.range(200).selectExpr("id % 100 AS k", "id AS partner")
    assert_same_rows(
        joins.salted_join(left_df, right_df, ["k"], how).collect(),
        left_df.join(right_df, "k", how).collect(),
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, as_if_large):
    df = spark.range(9000).selectExpr("if(id < 6000, 0, id) AS k", "id")
    assert (
        max_partition_size(joins.salted_join(df, df.groupBy("k").count(), ["k"])) < 3000
    )


def test_running_total_distributes_skewed_group_across_partitions(spark, as_if_large):
    df = spark.range(3000).selectExpr("if(id % 3 > 0, 50, id % 101) AS g", "id")
    totals_df = ranking.with_running_total(df, "total", "id", [F.desc("id")], ["g"])
    expected, sums = [], {}
    for g, amount in sorted(df.collect(), key=lambda row: (row.g, -row.id)):
        sums[g] = sums.get(g, 0) + amount
        expected.append((g, amount, sums[g]))
    assert totals_df.collect() == expected
    assert max_partition_size(totals_df) < 750


@pytest.mark.parametrize(
    "stretches", [history.VERSION_BUCKET_WIDTHS, (10**7, 5 * 10**7)]
)
def test_hot_cell_history_is_independent_of_version_bucket_widths(
    spark, odd, as_if_large, stretches
):
    periods = history.build_cell_history(
        read_table(spark, odd.folder, "flat_cells"), stretches
    ).collect()
    assert_same_rows(
        [(key.hex(), *rest) for key, *rest in periods], bf.cell_history(odd)
    )


@pytest.mark.parametrize(
    "min_similarity, min_common", [(0.25, 2), (1 / 3, 1), (0.6, 3)]
)
def test_similarity_join_matches_brute_force(
    spark, as_if_large, min_similarity, min_common
):
    rng = random.Random(min_common)
    edges = {
        (f"a{author}", f"l{int(rng.paretovariate(0.6))}")
        for author in range(200)
        for _ in range(rng.choice([1, 3, 6, 12, 40, 90]))
    }
    pairs_df = similarity.find_similar_authors(
        spark.createDataFrame(edges, EDGE_SCHEMA), min_similarity, min_common
    )
    assert_same_rows(
        pairs_df.collect(), bf.find_similar_pairs(edges, min_similarity, min_common)
    )


def test_link_shared_by_all_authors_does_not_cause_pair_explosion(spark):
    edges_df = spark.range(150_000).selectExpr(
        "string(id) AS author", "explode(array('all', string(id div 2))) AS link"
    )
    assert similarity.find_similar_authors(edges_df).count() == 75_000


def test_candidates_exclude_pairs_with_only_one_shared_link(spark, monkeypatch):
    captured_dfs = []
    original_candidates = similarity._candidates
    monkeypatch.setattr(
        similarity,
        "_candidates",
        lambda *args: captured_dfs.append(original_candidates(*args))
        or captured_dfs[0],
    )
    edges = [
        (f"{pair}", f"l{link}") for pair in combinations(range(120), 2) for link in pair
    ]
    assert (
        similarity.find_similar_authors(
            spark.createDataFrame(edges, EDGE_SCHEMA)
        ).count()
        == captured_dfs[0].count()
        == 0
    )


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000)
    filtered_df = joins.bloom_prefilter(df, df.where("id % 20 = 0"), ["id"])
    assert (
        filtered_df.where("id % 20 = 0").count() == 10_000
        and filtered_df.count() < 12_000
    )


def test_incremental_job_filters_to_changed_rows_before_resolving_versions(
    spark, odd, as_if_large, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 2048)
    table = CellTable(spark, table_path(odd.folder, "json_cells"))
    resolved_df = incremental._resolve_written_rows(
        checkpoint(table.writes().select("row_key").distinct()), table, table.writes()
    )
    assert re.search(
        r"partial_max_by.*SortMergeJoin [^\n]*LeftSemi.*BroadcastHashJoin",
        get_physical_plan(resolved_df),
        re.DOTALL,
    )
    assert_same_rows(resolved_df.collect(), table.current().collect())


def test_large_bloom_filter_probe_shuffles_keys_once(spark, as_if_large):
    keys_df = spark.range(3000).selectExpr("binary(string(id % 1000)) AS row_key")
    bloom_filter_df = checkpoint(
        sketches.build_bloom_filter(keys_df.where("length(row_key) < 3"))
    )
    probed_df = sketches.probe_bloom_filter(keys_df, bloom_filter_df)
    assert get_physical_plan(probed_df).count("Exchange") == 2
    assert (
        probed_df.count() == 1000
        and 100 <= probed_df.where("maybe_stored").count() < 110
    )


def test_connected_components_across_partitions_with_long_chain_and_hub(
    spark, as_if_large
):
    author_ids = random.Random(0).sample(range(1000), 120)
    edges = [
        (f"a{author_id}", f"l{index + offset}")
        for index, author_id in enumerate(author_ids)
        for offset in (0, 1)
    ]
    edges += [(f"fan{n}", "hub") for n in range(40)] + [("hub", "alone")]
    components_df = components.author_link_components(
        spark.createDataFrame(edges, EDGE_SCHEMA)
    )
    assert_same_rows(components_df.collect(), bf.find_connected_components(edges))


def test_sort_by_key_uses_byte_order(spark, odd):
    keys = [row.key for row in result(QUERIES["sort_by_key"], spark, odd)]
    assert keys == sorted(keys, key=str.encode)


def test_column_scan_pushes_down_family_and_qualifier_filters(spark, odd):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = get_physical_plan(QUERIES["scan_column"](spark, odd.folder))
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "EqualTo(family,data)" in plan and "EqualTo(qualifier,json)" in plan
    assert plan.count("Exchange") == 1 and "partial_max_by" in plan


@pytest.mark.parametrize(
    "name", ["count_by_key", "extract_field", "route_cells", "top_links_per_day"]
)
def test_records_are_parsed_once_without_python_udfs(spark, odd, name):
    plan = get_physical_plan(QUERIES[name](spark, odd.folder))
    assert (
        len(
            re.findall(
                r"from_json\(StructField\(items,ArrayType\((?:Map|Struct)Type", plan
            )
        )
        == 1
    )
    assert "Python" not in plan


@pytest.mark.parametrize("name", ["top_links_per_day", "top_values_per_field"])
def test_top_k_applies_partial_limit_before_shuffle(spark, odd, name):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_physical_plan(QUERIES[name](spark, odd.folder)),
    )


def test_skewed_keys_match_for_raw_and_preaggregated_input(spark, as_if_large):
    df = spark.range(30, numPartitions=2).selectExpr("if(id < 10, 0, id) AS key")
    skewed_keys = joins.find_skewed_keys(
        df.groupBy("key").count(), ["key"], counts="count"
    )
    assert skewed_keys == joins.find_skewed_keys(df, ["key"]) and list(
        skewed_keys.values()
    ) == [4]
