"""Tests for cleaning raw records. All records are synthetic; some are deliberately malformed."""

from datetime import date, datetime

from lexmill.jobs import section_store
from lexmill.jobs.section_store import SectionStore, iter_monthly_batches
from lexmill.operators.cleaning import clean_records, with_cleaning_outcome
from tests.frames import make_df, make_lines_df, get_physical_plan, rows_of

ACCEPTED_CASES = {
    "Chef de Projet (H/F), 35h\tDescription": "chef de projet h f h\tdescription",
    "\\nVente\\tB2B\tprofil_recherche": " vente b b\tprofil recherche",
    "PME d’Évry\tSociete-Descriptif": "pme d évry\tsociete descriptif",
    "a\nb\tdescription": "a b\tdescription",
    "Poste\tLyon 69\tdescription": "poste\tlyon \tdescription",
    "Poste\tdescription\t\t": "poste\tdescription\t\t",
    "Description": "description",
    "cafe\u0301s\tdescription": "cafe s\tdescription",
    "C:\\temp\tdescription": "c emp\tdescription",
    "Poste\\\tdescription": "poste \tdescription",
}
REJECTED_CASES = {
    "PME\tSociété descriptif": "other_label",
    "Poste\tdescription\n": "other_label",
    "Poste\tsalaire": "other_label",
    "Poste\t": "no_label",
    "2024 !\tdescription": "blank_text",
    "\tdescription": "blank_text",
    "\t\t": "blank_text",
    None: "null_text",
}


def test_keeps_and_normalizes_accepted_sections(spark):
    cleaned_df = clean_records(make_lines_df(spark, [*ACCEPTED_CASES, *REJECTED_CASES]))
    assert rows_of(cleaned_df, "line_id", "line") == list(
        enumerate(ACCEPTED_CASES.values())
    )


def test_every_record_has_an_outcome(spark):
    outcomes_df = with_cleaning_outcome(
        make_lines_df(spark, [*ACCEPTED_CASES, *REJECTED_CASES])
    )
    assert (
        dict(rows_of(outcomes_df, "raw_text", "outcome"))
        == dict.fromkeys(ACCEPTED_CASES, "kept") | REJECTED_CASES
    )


def test_filters_by_custom_labels(spark):
    assert rows_of(
        clean_records(make_lines_df(spark, REJECTED_CASES), ["salaire"]), "text"
    ) == [("poste",)]


def test_batch_merge_is_order_independent_and_idempotent(spark, tmp_path):
    january = datetime(2024, 1, 31, 23, 59, 59)
    february = datetime(2024, 2, 1)
    rows = [
        (5, january, "Poste\tdescription"),
        (5, january, "Poste\tdescription"),
        (2, february, "POSTE\tDescription"),
        (3, february, "Autre\tdescription"),
        (4, february, None),
    ]
    make_df(
        spark, rows, "record_id long, exported_at timestamp_ntz, raw_text string"
    ).write.parquet(str(tmp_path / "records"))
    batches = dict(iter_monthly_batches(spark.read.parquet(str(tmp_path / "records"))))
    assert "GreaterThanOrEqual(exported_at" in get_physical_plan(batches["2024-01"])
    store = SectionStore(spark, str(tmp_path / "store"))
    merge_results = [
        store.merge(batches[month]) for month in ("2024-02", "2024-01", "2024-02")
    ]
    assert merge_results == [True, True, False]
    assert rows_of(store.sections()) == [
        ("autre\tdescription", 1, 3, date(2024, 2, 1), date(2024, 2, 1)),
        ("poste\tdescription", 2, 2, date(2024, 1, 31), date(2024, 2, 1)),
    ]


def test_partial_month_merges_match_full_merge_and_write_incrementally(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(section_store, "MAX_PARTS", 2)
    rows = [
        (n, datetime(2024, 1, n), f"{word}\tdescription")
        for n, word in enumerate("abcaa", 1)
    ]
    month_df = make_df(
        spark, rows, "record_id long, exported_at timestamp_ntz, raw_text string"
    )
    full_store, incremental_store = (
        SectionStore(spark, str(tmp_path / name)) for name in ("whole", "parts")
    )
    full_store.merge(month_df)
    merge_results = [
        incremental_store.merge(month_df.filter(f"record_id <= {max_id}"))
        for max_id in (0, 3, 4, 5, 5)
    ]
    assert merge_results == [False, True, True, True, False]
    assert rows_of(incremental_store.sections()) == rows_of(full_store.sections())
    version_paths = sorted(tmp_path.glob("parts/v*/sections"))
    assert [spark.read.parquet(str(path)).count() for path in version_paths] == [
        3,
        1,
        3,
    ]
