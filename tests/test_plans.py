"""Tests that the plan helpers return complete results and produce scalable physical plans."""

from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import desc, lit, sort_array, spark_partition_id

from lexmill.operators.language import LanguageDetector
from lexmill.plans import joins
from lexmill.plans.concurrency import run_concurrently
from lexmill.plans.groups import dedupe_within_batches, top_per_group, with_group_total
from lexmill.plans.joins import join_lookup, materialize_sized
from lexmill.plans.numbering import number_rows
from lexmill.plans.partitioning import task_count, ensure_min_parallelism
from lexmill.plans.workspace import materialize, shared_folder
from lexmill.queries import cleaning, language, ngrams, words
from tests.faults import assert_survives_lost_shuffles
from tests.frames import (
    make_corpus,
    make_df,
    get_physical_plan,
    make_profiles_df,
    rows_of,
)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows have key 0 and a few have a null key."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 100 = 1 THEN NULL ELSE id END AS key"
    )
    return spark.range(0, 3_000, 1, 6).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_lookup_matches_regular_join(spark, skewed, either_join, how):
    lookup_df = spark.range(0, 3_000, 2).selectExpr("id AS key", "string(id) AS name")
    expected = rows_of(skewed.join(lookup_df, "key", how))
    assert rows_of(join_lookup(skewed, lookup_df, "key", how)) == expected


def test_table_bytes_includes_strings_in_arrays(spark):
    df = make_df(spark, [(["x" * 1_000] * 3,), ([],), (None,)], "names array<string>")
    assert 3_000 < joins.table_bytes(df) < 3_500


def test_join_lookup_keeps_hot_key_distributed(
    spark, skewed, limit_broadcast, monkeypatch
):
    monkeypatch.setattr(joins, "KEY_SHARES", 20)
    limit_broadcast(1_000)
    joined = join_lookup(skewed, spark.range(3_000).toDF("key"), "key")
    key_partitions = joined.select("key", spark_partition_id()).collect()
    hot_key_partitions = [pid for key, pid in key_partitions if key == 0]
    assert len(hot_key_partitions) == 1_000 and len(set(hot_key_partitions)) == 6
    assert "SortMergeJoin" in get_physical_plan(joined)


def test_join_lookup_does_not_shuffle_null_keys(spark, limit_broadcast):
    limit_broadcast(1_000)
    df = spark.range(0, 3_000, 1, 6).selectExpr("if(id % 10 = 0, id, NULL) AS key")
    joined = join_lookup(df, spark.range(3_000).toDF("key"), "key", "left")
    key_partitions = joined.select("key", spark_partition_id()).collect()
    assert (
        sorted(Counter(pid for key, pid in key_partitions if key is None).values())
        == [450] * 6
    )


def test_word_lookup_over_broadcast_limit_uses_one_scan_and_one_shuffle(
    spark, limit_broadcast
):
    # Synthetic corpus: each non-empty line has two common words and two unique words.
    corpus = make_corpus(
        spark, [f"the le java{n} le{n}the" * (n > 0) for n in range(300)]
    )
    vocabulary = make_df(spark, [("jav", 0), ("the", 1)], "term string, term_id int")
    detector = LanguageDetector.from_profiles(make_profiles_df(spark)).stored()

    def build_results():
        yield corpus.encode(vocabulary).select("line_id", sort_array("terms"))
        ranked = detector.rank(corpus.documents, "text", ["line_id"])
        yield ranked.selectExpr(
            "line_id", "n_grams", "tag", "round(ranking[0].score, 6)"
        )

    expected = list(map(rows_of, build_results()))
    limit_broadcast(3_000)
    for result, expected_rows in zip(build_results(), expected):
        plan = get_physical_plan(result)
        assert plan.count("split(text") == plan.count("hashpartitioning(line_id") == 1
        assert "Union" not in plan and "_window" in plan
        assert rows_of(result) == expected_rows


def test_materialized_size_includes_strings_and_arrays(spark):
    df = make_df(
        spark, [("é" * 50, [1, 2, 3]), (None, None)], "term string, ids array<int>"
    )
    assert materialize_sized(df)[1] == 2 * 32 + 100 + 24
    assert materialize_sized(df.filter("false"))[1] == 0


def test_row_numbers_are_contiguous_across_partitions(spark, skewed):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = number_rows(skewed, ["key", "id"], "number")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert numbered.rdd.getNumPartitions() == 8
    assert [row[2] for row in rows_of(numbered, "key", "id", "number")] == list(
        range(3_000)
    )
    assert number_rows(skewed.filter("id < 0"), ["id"], "number").count() == 0


def test_with_group_total_avoids_window_functions(spark, skewed):
    with_totals = with_group_total(skewed.dropna(), ["key"], lit(1), "rows")
    assert set(rows_of(with_totals.filter("key < 3"), "key", "rows")) == {
        (0, 1_000),
        (2, 1),
    }
    assert "Window" not in get_physical_plan(with_totals)


def test_top_per_group_limits_rows_before_shuffle(skewed):
    top_df = top_per_group(skewed, ["key"], [desc("id")], 2)
    assert rows_of(top_df.filter("key = 0"), "place", "id") == [(1, 2_997), (2, 2_994)]
    assert "Partial" in get_physical_plan(
        top_df
    ) and "WindowGroupLimit" in get_physical_plan(top_df)


def test_dedupe_within_batches_does_not_shuffle(skewed):
    deduped = dedupe_within_batches(skewed.select("key"))
    assert set(rows_of(deduped)) == set(rows_of(skewed, "key"))
    assert deduped.filter(
        "key = 0"
    ).count() == 6 and "Exchange" not in get_physical_plan(deduped)


def test_only_small_inputs_are_repartitioned_for_parallelism(spark):
    large_df = spark.range(10**9)
    cores = spark.sparkContext.defaultParallelism
    assert ensure_min_parallelism(large_df) is large_df
    assert (
        ensure_min_parallelism(spark.range(0, 10, 1, 1)).rdd.getNumPartitions() == cores
    )
    assert task_count(spark.range(10**11)) > 50 * task_count(large_df) > 50 * cores
    assert task_count(spark.range(10)) == cores


def test_size_estimates_stay_bounded_across_iterative_joins(spark):
    ids = spark.range(0, 3, 1, 1)
    for _ in range(6):
        ids = materialize(ids.join(ids.toDF("id"), "id").join(ids.toDF("id"), "id"))
        estimate = ids._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        assert len(str(estimate)) <= 200
    assert rows_of(ids) == [(0,), (1,), (2,)]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(5).count, lambda: "second") == [
        5,
        "second",
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


@pytest.mark.parametrize("query", [ngrams.term_frequency, language.detect_language])
def test_query_shuffles_documents_once_without_shuffling_tokens(spark, data_dir, query):
    plan = get_physical_plan(query(spark, data_dir))
    assert (
        plan.count("Exchange hashpartitioning") == 1 and "ShuffledHashJoin" not in plan
    )


def test_keywords_are_ranked_without_shuffling_tokens(spark, data_dir):
    assert (
        get_physical_plan(words.document_keywords(spark, data_dir)).count(
            "hashpartitioning(line_id"
        )
        == 1
    )


def test_cleaning_normalizes_once_and_prunes_columns(spark, data_dir):
    plan = get_physical_plan(cleaning.approx_section_lengths(spark, data_dir))
    assert plan.count(r"\p{L}") == 1
    assert "ReadSchema: struct<raw_text:string>" in plan


def test_materialize_preserves_nondeterministic_values_after_shuffle_loss(spark):
    uuid_df = spark.range(100).selectExpr(
        "reflect('java.util.UUID', 'randomUUID') AS key"
    )
    assert_survives_lost_shuffles(
        spark, lambda: materialize(uuid_df).repartition(3, "key")
    )
    with pytest.raises(AssertionError, match="At index"):
        assert_survives_lost_shuffles(spark, lambda: uuid_df.repartition(3, "key"))


def test_number_rows_cleans_up_sort_shuffle(spark):
    context = spark._jsc.sc()
    sort_shuffle_id = context.newShuffleId() + 1
    numbered = number_rows(spark.range(50), [desc("id")], "place")
    assert sort_shuffle_id < context.newShuffleId()
    assert not context.env().mapOutputTracker().containsShuffle(sort_shuffle_id)
    assert rows_of(numbered) == [(i, 49 - i) for i in range(50)]
