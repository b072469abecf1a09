import base64
import gzip
import hashlib
import io
import zipfile
from collections import Counter

import pyarrow as pa
import pytest

from lexmill.llm.warc_records import parse_record
from lexmill.llm.web_archives import (
    list_packages,
    read_index,
    read_records,
    write_packages,
)
from lexmill.llm.zip_directory import ZIP64_EOCD, read_directory, read_member
from tests.frames import make_df, rows_of
from tests.llm.corpora import PAGES_SCHEMA, with_extra_columns

MEMBERS = {"a.txt": b"first" * 50, "empty": b"", "dossier/é.bin": bytes(range(256))}


def build_zip(members, compression=zipfile.ZIP_STORED, comment=b""):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        archive.comment = comment
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def extract_zip(data):
    reader = pa.BufferReader(data)
    return {
        member.name: read_member(reader, member) for member in read_directory(reader)
    }


def make_third_party_record(payload, stated=None):
    """Build a synthetic WARC record as other crawlers write it: uncompressed, with a Base32 digest."""
    block = b"HTTP/1.1 200 OK\r\n\r\n" + payload
    digest = base64.b32encode(hashlib.sha1(stated or payload).digest())
    return (
        b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: http://a.test/\r\n"
        b"WARC-Payload-Digest: sha1:%s\r\nContent-Type: application/http\r\n"
        b"Content-Length: %d\r\n\r\n%s\r\n\r\n" % (digest, len(block), block)
    )


@pytest.mark.parametrize("method", [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED])
@pytest.mark.parametrize("zip64", [False, True])
def test_reads_archives_written_by_zipfile(monkeypatch, method, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    data = build_zip(MEMBERS, method, comment=b"PK\x05\x06" + bytes(30))
    assert (ZIP64_EOCD.mark in data) == zip64
    assert extract_zip(data) == MEMBERS and extract_zip(build_zip({})) == {}


def test_corrupt_archives_and_records_raise_value_error():
    # These archives and records are corrupted on purpose.
    data = build_zip(MEMBERS)
    for corrupted in (b"", data[:-1], data[40:], data.replace(b"first", b"wrong")):
        with pytest.raises(ValueError):
            extract_zip(corrupted)
    for corrupted in (
        make_third_party_record(b"page")[:-6],
        make_third_party_record(b"page", stated=b"other"),
    ):
        with pytest.raises(ValueError):
            parse_record(corrupted)


def test_round_trip_with_revisits(spark, tmp_path, either_join):
    large_html = "é" * 500
    small_html = "x" * 999
    warc_like_html = "\r\n\r\nWARC/1.1\r\n\x00" * 200_000
    url = "http://a.test/"
    output_dir = str(tmp_path / "new folder")
    rows = [
        (1, url, large_html),
        (9, None, large_html),
        (9, None, large_html),
        (-3, url, large_html),
        (None, url, large_html),
    ]
    rows += [
        (4, url, small_html),
        (5, url, small_html),
        (6, "a b\r\nPage-ID: 0", None),
        (7, url, warc_like_html),
    ]
    pages_df = with_extra_columns(
        make_df(spark, rows, PAGES_SCHEMA), "payload", "digest", "key"
    )
    write_packages(pages_df, output_dir, package_bytes=1_000)

    package_paths = list((tmp_path / "new folder").glob("*.wacz"))
    for package in map(zipfile.ZipFile, package_paths):
        assert package.testzip() is None
        assert gzip.decompress(package.read("archive/pages.warc.gz")).startswith(
            b"WARC/1.1\r\n"
        )
    (package_paths[0].parent / "lost-attempt.wacz").write_bytes(
        package_paths[0].read_bytes()
    )

    def build_expected_row(page_id, url, html):
        payload = (html or "").encode()
        is_revisit = html == large_html and page_id != 9
        url = url and url.replace(" ", "%20").replace("\r\n", "%0D%0A")
        type_and_reference = ("revisit", 9) if is_revisit else ("response", None)
        stored_payload = None if is_revisit else payload
        return (
            page_id,
            url,
            *type_and_reference,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            stored_payload,
        )

    index_df = read_index(list_packages(spark, output_dir))
    assert Counter(rows_of(read_records(index_df))) == Counter(
        build_expected_row(*row) for row in rows
    )
    assert rows_of(read_records(index_df.filter("url LIKE 'a%'")), "page_id") == [(6,)]
    with pytest.raises(FileExistsError):
        write_packages(pages_df, output_dir)


def test_reads_third_party_package(spark, tmp_path):
    record = make_third_party_record(b"<p>page")
    path = str(tmp_path / "other.wacz")
    index_line = (
        b'test,a)/ 2024 {"offset": "5", "length": "%d", "filename": "d.warc"}\n'
        % len(record)
    )
    with zipfile.ZipFile(path, "w") as package:
        package.writestr("archive/d.warc", b"12345" + record)
        index = gzip.compress(b"!meta 0 {}\n") + gzip.compress(index_line)
        package.writestr("indexes/index.cdx.gz", index, zipfile.ZIP_DEFLATED)
    packages_df = make_df(spark, [(path,), (path,), (None,)], "package string")
    assert rows_of(read_records(read_index(packages_df)), "url", "payload") == [
        ("http://a.test/", b"<p>page")
    ]


def test_empty_input_writes_no_records(spark, tmp_path):
    write_packages(make_df(spark, [], PAGES_SCHEMA), str(tmp_path / "none"))
    assert (
        rows_of(read_records(read_index(list_packages(spark, str(tmp_path / "none")))))
        == []
    )
