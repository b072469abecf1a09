"""Edge-case rows to add to the sample tables. All data, including malformed text, is synthetic."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lexmill.sources.tables import SCHEMAS

NOON = datetime(2024, 2, 29, 12)
A_DAY_LATER = datetime(2024, 3, 1, 12)

# Rows omit the leading ID column, which copy_with_edge_case_rows generates.
EDGE_CASE_ROWS = {
    "advert_records": [
        (None, None, NOON, None),
        (None, NOON, A_DAY_LATER, "Juste à temps\tdescription"),
        (1, NOON, A_DAY_LATER.replace(microsecond=1), "En retard\tdescription"),
        (1, A_DAY_LATER, NOON, "\ufeffRe vis\tdescription\t\t"),
        (1, None, datetime(2023, 12, 31, 23, 59, 59, 999999), "Description"),
        (1, NOON, NOON, ""),
        (1, NOON, NOON, "\t\t"),
        (2, NOON, NOON, "İSTANBUL ΟΔΟΣ \U0001d49c\U0001d49c\tProfil_Recherche"),
        (2, NOON, NOON, "a@endline\r\nb@endline@\tdescription"),
        (2, NOON, NOON, "fin\tdescription@endline"),
        (2, NOON, NOON, "C:\\temp\\\\n\\N\\\t \tdescription"),
    ],
    "labeled_lines": [
        (None,),
        ("",),
        ("\t\t",),
        ("\tdescription",),
        ("aaaa  aaaa\t(odd,label)\t",),
        (
            "\U0001d49c\U0001d49c\U0001d49c\U0001d49c a\u2028bc a\u00a0b\x85c\tdescription",
        ),
        ("re" * 1_500 + "\tprofil recherche",),
        ("1234 漢字",),
    ],
    "tagged_lines": [
        (None,),
        ("fr\ttexte\t\t",),
        ("\t\tdescription",),
        ("fr\tzza zzb zzc \U0001d49c \U0001d49c\U0001d49c\t\tlyon",),
        ("fr\tzzstop zzd zzstop\tdescription",),
    ],
    "replacement_lines": [
        ("zza zzx",),
        ("zza   zzb ignored",),
        ("zzb zza",),
        ("zzc z\tc",),
        ("zzd zzstop",),
        (" zzd nothing",),
        ("zzd ",),
    ],
    "stopword_lines": [("zzstop",), ("zzstop",), (" zza",), ("",), (None,)],
    "id_lines": [
        (None,),
        ("\t",),
        ("7\t;",),
        ("7\t1;;2",),
        ("007\t3;3;3;;\tx\u2028y",),
        ("7\t" + "5;" * 20_000,),
        ("7\t\t1",),
        ("٣\t1",),
        ("9" * 19 + "\t1",),
        ("9" * 18 + "\t999999999",),
        ("8\t9999999999",),
    ],
    "topic_states": [
        (None, None),
        ([], []),
        ([1, None], [0, 0]),
        ([1, 2], [0, None]),
        ([1, 2], [0, 10]),
        ([1, 2], [0]),
        ([2500, 2500], [3, 1]),
    ],
    "model_updates": [
        (0, 0, 2600, 5),
        (11, 0, 2600, -5),
        (7, 11, 3, -2),
        (None, 1, 3, 1),
        (6, 1, 2601, 2**31 - 1),
        (6, 1, 2601, 2**31 - 1),
    ],
    "language_samples": [
        ("x'y.`z", "a"),
        ("FR", "Re\\nVIS"),
        ("fr", "12"),
        (None, "re"),
        ("fr", None),
    ],
    "documents": [(None,), ("",), ("ABC\\nabc\tİİİ",)],
    "embeddings": [
        (None,),
        ([],),
        ([1.0, None],),
        ([float("nan")],),
        ([float("-inf")],),
        ([1e-45, 3.4028235e38, 0.1, -1e-4],),
    ],
}


def copy_with_edge_case_rows(data_dir: str, output_dir: Path) -> str:
    """Copy the tables to ``output_dir``, adding edge-case rows with IDs above all existing IDs."""
    for table_name, schema in SCHEMAS.items():
        columns = [column.split()[0] for column in schema.split(",")]
        table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=columns)
        rows_with_ids = enumerate(EDGE_CASE_ROWS.get(table_name, []), start=2**60)
        rows = [dict(zip(columns, (row_id, *row))) for row_id, row in rows_with_ids]
        edge_case_table = pa.Table.from_pylist(rows, table.schema)
        pq.write_table(
            pa.concat_tables([edge_case_table, table]),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)
