import gzip
from collections import Counter

import pytest

from bitsieve.llm.queries import archive_pages
from bitsieve.llm.statements import ARCHIVED_RECORDS_SQL
from bitsieve.llm.warc import read_archives, resolve_revisits, write_archives
from tests.comparing import assert_same_rows, run_sql
from tests.llm.samples import LONG_TEXT, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def read_resolved_archives(spark, path):
    return resolve_revisits(read_archives(spark, str(path), payloads=True))


def test_archived_records_match_reference_sql(spark, corpus_dir):
    assert_same_rows(
        archive_pages(spark, corpus_dir), run_sql(ARCHIVED_RECORDS_SQL, corpus_dir)
    )


def test_payloads_round_trip_and_are_deduplicated(spark, tmp_path, either_way):
    # Synthetic payload and URL that mimic WARC record framing.
    framing = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    rows = [(n, f"http://a.example/{n}", f"page {n % 90}") for n in range(200)]
    rows += [
        (300, "http://é.example/\r\nWARC-Type: revisit", framing),
        (301, None, None),
    ]
    rows += [
        (None, "u", LONG_TEXT),
        (302, "v", LONG_TEXT),
        (303, "w", "x"),
        (303, "w", "x"),
    ]
    output_dir = tmp_path / "with space"
    write_archives(
        with_conflicting_columns(spark.createDataFrame(rows, PAGES_SCHEMA)),
        str(output_dir),
    )

    records = read_resolved_archives(spark, output_dir).collect()
    assert Counter(
        (row.page_id, bytes(row.payload).decode()) for row in records
    ) == Counter((page_id, html or "") for page_id, _, html in rows)
    revisits = {
        row.page_id: row.refers_to for row in records if row.record_type == "revisit"
    }
    assert revisits == {n: n % 90 for n in range(90, 200)} | {None: 302}
    stored = b"".join(
        gzip.decompress(file.read_bytes()) for file in output_dir.glob("*.warc.gz")
    )
    assert stored.count(LONG_TEXT.encode()) == 1
    assert stored.count(b"WARC-Refers-To: <urn:uuid:") == len(revisits)
    assert [file.name for file in output_dir.glob("_*")] == ["_SUCCESS"]


def test_merging_crawls_deduplicates_payloads(spark, tmp_path):
    for name, ids in {"old": [1, 2], "new": [3, 4]}.items():
        pages = spark.createDataFrame([(n, "u", "same") for n in ids], PAGES_SCHEMA)
        write_archives(pages, f"{tmp_path}/{name}")
    combined_df = read_resolved_archives(spark, tmp_path / "{old,new}")
    write_archives(combined_df, f"{tmp_path}/all", payload_col="payload")
    merged = (
        read_resolved_archives(spark, tmp_path / "all")
        .select("page_id", "refers_to")
        .collect()
    )
    assert dict(merged) == {1: None, 2: 1, 3: 1, 4: 1}


def test_external_revisits_resolve_by_digest_or_remain_unresolved(spark, tmp_path):
    def make_record(record_type, record_id, fields="", block=""):
        header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: {record_id}\r\n{fields}"
        return f"{header}Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n"

    digest_of_abc = "WARC-Payload-Digest: sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5\r\n"
    records = [
        make_record("warcinfo", "a"),
        *(make_record("response", x, block="abc") for x in "bc"),
    ]
    records += [make_record("revisit", "d", digest_of_abc), make_record("revisit", "e")]
    (tmp_path / "plain.warc").write_bytes("".join(records).encode())
    result = read_resolved_archives(spark, tmp_path).select(
        "record_id", "refers_to_record", "payload_bytes"
    )
    expected = [("b", None, 3), ("c", None, 3), ("d", "b", 3), ("e", None, None)]
    assert sorted(result.collect()) == expected

    (tmp_path / "cut.warc").write_bytes(records[1][:-6].encode())
    with pytest.raises(Exception, match="cut short"):
        read_resolved_archives(spark, tmp_path)
    with pytest.raises(FileExistsError):
        write_archives(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path))


def test_empty_input_returns_no_records(spark, empty_dir):
    assert archive_pages(spark, empty_dir).collect() == []
