import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, floor

from lexmill.llm import batches, count_min, substrings
from lexmill.llm.sketch_routes import Routes, filter_repeated_entries
from lexmill.llm.substrings import PassageSettings, remove_repeated_passages
from tests.frames import make_df, get_physical_plan, rows_of
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_words,
    text_of,
    with_extra_columns,
)


def deduplicate_brute_force(rows, window):
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, words in sorted(row for row in tokenized if row[0] is not None):
        for pos in range(len(words) - window + 1):
            first_doc_ids.setdefault(tuple(words[pos : pos + window]), doc_id)
    for doc_id, words in tokenized:
        removed_positions = set()
        for pos in range(len(words) - window + 1):
            if (
                doc_id is not None
                and first_doc_ids[tuple(words[pos : pos + window])] < doc_id
            ):
                removed_positions.update(range(pos, pos + window))
        remaining_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), remaining_words


@pytest.mark.parametrize(
    "settings",
    [
        PassageSettings(),
        PassageSettings(3, 10_000, 3_000),
        PassageSettings(3, 10_000, 3_000, 4),
    ],
    ids=["defaults", "small blocks", "three tiers"],
)
def test_matches_brute_force(spark, settings):
    passage = generate_words(0, 70)
    long_passage = generate_words(1, 60_000)
    texts = [
        text_of(generate_words(n, n % 7), passage[n % 25 :], generate_words(-n, 5))
        for n in range(2, 90)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        text_of(long_passage),
        "\n".join(long_passage[-55:]),
        "a " * 120,
        "a  " * 50,
        "a " * 49,
    ]
    rows = [*enumerate(texts), (2**62, texts[0]), (-5, text_of(passage[:50]))]
    duplicate_text = text_of(generate_words(500, 60))
    null_id_text = text_of(generate_words(501, 60))
    rows += [
        (200, duplicate_text),
        (200, duplicate_text),
        (200, texts[3]),
        (None, null_id_text),
        (201, null_id_text),
    ]
    rows += [(None, texts[0]), (None, None)]
    deduped_rows = remove_repeated_passages(
        make_df(spark, rows, DOCUMENTS_SCHEMA), settings
    ).collect()
    actual = [
        (r.doc_id, r.n_words, r.n_removed, (r.text or "").encode().split())
        for r in deduped_rows
    ]
    assert sorted(actual, key=repr) == sorted(
        deduplicate_brute_force(rows, settings.window), key=repr
    )


@pytest.mark.parametrize("window", [1, 5])
def test_preserves_word_positions_across_block_slices(spark, monkeypatch, window):
    monkeypatch.setattr(batches, "SLICE_BYTES", 700)
    texts = [
        text_of(generate_words(n, n % 4), generate_words(1_000 + n % 9, 4 + n % 13))
        for n in range(200)
    ]
    rows = [
        *enumerate(texts + EDGE_CASE_TEXTS),
        (7, texts[7]),
        *[(None, text) for text in texts[:20]],
    ]
    deduped_rows = remove_repeated_passages(
        make_df(spark, rows, DOCUMENTS_SCHEMA), PassageSettings(window)
    ).collect()
    actual = [
        (r.doc_id, r.n_words, r.n_removed, (r.text or "").encode().split())
        for r in deduped_rows
    ]
    assert sorted(actual, key=repr) == sorted(
        deduplicate_brute_force(rows, window), key=repr
    )


def test_block_with_only_null_ids_is_unchanged(spark):
    documents_df = make_df(spark, [(None, "a b c"), (None, "a b c")], DOCUMENTS_SCHEMA)
    deduped_df = remove_repeated_passages(documents_df, PassageSettings(3))
    assert rows_of(deduped_df, "text", "n_removed") == [("a b c", 0)] * 2


def test_preserves_whitespace_and_extra_columns_and_shuffles_text_once(spark):
    documents_df = make_documents_df(spark, [" a  b\nc d ", "x\n\ty a b c z", None])
    documents_df = with_extra_columns(
        documents_df.join(spark.range(3).toDF("doc_id"), "doc_id"), "block", "a.b"
    )
    deduped_df = remove_repeated_passages(
        with_extra_columns(documents_df, "others", "N_WORDS"), PassageSettings(3)
    )
    assert deduped_df.columns == [
        "doc_id",
        "text",
        "block",
        "a.b",
        "others",
        "n_words",
        "n_removed",
    ]
    rows = collect_by_id(deduped_df)
    assert [rows[n].text for n in range(3)] == [" a  b\nc d ", "x\n\ty z", None]
    assert rows[1][2:] == ("block", "a.b", "others", 6, 3)
    assert get_physical_plan(deduped_df).count("ReusedExchange") == 2


def test_heavily_duplicated_row_does_not_skew_blocks(spark):
    documents_df = make_df(
        spark, [(1, "a b c"), *[(2, "a b c d")] * 2_000], DOCUMENTS_SCHEMA
    )
    blocks_df, _ = substrings._assign_blocks(documents_df, 20_000)
    assert max(size for _, size in blocks_df.groupBy("block").count().collect()) < 200
    deduped_df = remove_repeated_passages(
        documents_df, PassageSettings(3, block_bytes=20_000)
    )
    assert rows_of(deduped_df, "text") == [("a b c",), *[("d",)] * 2_000]


@pytest.mark.parametrize("parts", [4, 4096])
def test_empty_input_returns_no_rows(spark, parts):
    settings = PassageSettings(sketch_parts=parts)
    assert (
        rows_of(remove_repeated_passages(make_documents_df(spark, []), settings)) == []
    )


def test_tier_forwards_window_shared_by_all_blocks_once_per_group(spark):
    rows = [(-7, 7, n, n) for n in range(100)]
    candidates_df = make_df(spark, rows, "high long, low long, place long, doc_id long")
    marked_df = substrings._mark_duplicates(candidates_df, floor(col("place") / 10))
    assert rows_of(marked_df.filter("high = -7"), "doc_id") == [
        (n,) for n in range(0, 100, 10)
    ]
    assert marked_df.filter("doc_id IS NULL").select("high").distinct().count() == 90


def test_routes_cover_all_shards_with_minimal_tiers_and_balanced_fan_out():
    actual = [Routes.to(num_shards, 4096) for num_shards in (1, 4096, 4097, 8_000_000)]
    assert actual == [Routes(1, 1), Routes(4096, 1), Routes(65, 2), Routes(2829, 2)]


def test_routed_sketches_have_no_false_negatives_and_few_false_positives(spark):
    routes = Routes(fan=4, tiers=2)
    addresses = routes.addresses(
        np.random.default_rng(0).integers(0, 2**64, (20, 1_000), np.uint64)
    )
    addresses[:, 0], addresses[:, 1], addresses[10:, 3] = (
        addresses[0, 0],
        addresses[:, 2],
        addresses[:10, 3],
    )
    sketches = [
        routes.sketch(sender, sender_addresses)
        for sender, sender_addresses in enumerate(addresses)
    ]
    assert max(map(len, sketches)) == routes.fan
    repeated = filter_repeated_entries(
        spark.createDataFrame(pa.concat_tables(sketches)), routes
    ).toArrow()
    for sender, sender_addresses in enumerate(addresses):
        is_candidate = routes.holds(
            repeated.filter(repeated["sender"].to_numpy() == sender), sender_addresses
        )
        assert is_candidate[:4].all() and is_candidate[4:].mean() < 0.03


def test_merged_sketches_have_no_false_negatives_and_few_false_positives():
    hashes = np.random.default_rng(0).integers(0, 2**64, 50_000, np.uint64)
    partitions = [
        hashes[:30_000],
        hashes[29_000:],
        hashes[:0],
        np.repeat(hashes[:10], 2),
    ]
    sketches = [
        dict(count_min.sparse_sketch(count_min.addresses(partition, 4)))
        for partition in partitions
    ]
    candidates = set()
    for shard in range(4):
        entries = np.concatenate(
            [sketch[shard] for sketch in sketches if shard in sketch]
        )
        entries = entries[count_min.merged_estimates(entries) > 1]
        candidates.update(count_min.entry_addresses(np.array(shard), entries).tolist())
    duplicates = count_min.addresses(
        np.concatenate([hashes[:10], hashes[29_000:30_000]]), 4
    )
    assert set(duplicates.tolist()) <= candidates and len(candidates) < len(
        duplicates
    ) + 0.02 * len(hashes)
