"""Test that pages round-trip losslessly through WARC archives."""

import base64
import gzip
import hashlib
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from cartilha.llm.warc import (
    Extent,
    archive_round_trip,
    coalesce_extents,
    read_records,
    write_archives,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_prose,
    write_table,
)

pytestmark = pytest.mark.side_by_side

# One payload and one URL mimic WARC syntax to test for record and header injection.
PAYLOADS = [
    "\r\n\r\nWARC/1.1\r\n\r\n",
    make_prose(1, 200_000),
    *EDGE_CASE_TEXTS,
    "x",
    "x",
]
SITE = "https://example.org/"
URLS = [None, "", f"{SITE}ä b?q=%20\r\nWARC-Type: forged", *[SITE] * 7]


def make_pages(spark, ids=range(len(PAYLOADS))):
    columns = {"page_id": pa.array(ids, pa.int64()), "url": URLS, "html": PAYLOADS}
    return spark.createDataFrame(
        pa.table(columns | dict.fromkeys(["key", "content"], URLS))
    )


def test_lowest_page_id_among_duplicate_payloads_is_response_record(spark, tmp_path):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    data_dir = write_table(
        tmp_path, "pages", page_id=range(len(URLS)), url=URLS, html=PAYLOADS
    )
    bodies = [(html or "").encode() for html in PAYLOADS]
    expected = []
    for page_id, body in enumerate(bodies):
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        type_and_ref = (
            ("response", None)
            if bodies.index(body) == page_id
            else ("revisit", bodies.index(body))
        )
        expected.append((page_id, len(body), digest, *type_and_ref, URLS[page_id]))
    assert collect_sorted_by_id(archive_round_trip(spark, data_dir)) == expected


def test_archives_are_valid_warc_and_revisits_reference_responses(spark, tmp_path):
    output_dir = tmp_path / "a folder"
    index_df = write_archives(
        make_pages(spark).coalesce(1), str(output_dir), archive_bytes=900
    )
    archives = list((output_dir / "archives").iterdir())
    assert 1 < len(archives) < index_df.count()
    headers = []
    for remaining in (gzip.decompress(archive.read_bytes()) for archive in archives):
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            headers.append(dict(re.findall(r"(\S+): ([^\r]*)", header.decode())))
            length = int(headers[-1]["Content-Length"])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and remaining[length : length + 4] == b"\r\n\r\n"
            )
            remaining = remaining[length + 4 :]
    digests = {
        header["WARC-Record-ID"]: header["WARC-Payload-Digest"] for header in headers
    }
    revisits = [header for header in headers if header["WARC-Type"] == "revisit"]
    assert len(digests) == len(PAYLOADS) and len(revisits) == 3
    assert all(
        digests[header["WARC-Refers-To"]] == header["WARC-Payload-Digest"]
        for header in revisits
    )


def test_reads_only_selected_records_and_does_not_deduplicate_small_payloads(
    spark, lake_dir
):
    index_df = write_archives(make_pages(spark), lake_dir, min_revisit_bytes=2)
    records_df = read_records(
        index_df.filter("key % 2 = 1"), lake_dir, max_gap=0
    ).select("key", "payload")
    assert dict(records_df.collect()) == {
        str(i): PAYLOADS[i].encode() for i in range(1, 10, 2)
    }


def test_preserves_records_with_null_and_duplicate_ids(spark, lake_dir):
    index_df = write_archives(make_pages(spark, [*[None] * 8, 4, 4]), lake_dir)
    counts = Counter(
        (row.key, row.refers_to) for row in read_records(index_df, lake_dir).collect()
    )
    assert counts == {(None, None): 7, (None, "4"): 1, ("4", None): 2}


def test_rejects_payload_with_digest_mismatch(spark, tmp_path):
    index_df = write_archives(make_pages(spark).filter("page_id = 5"), str(tmp_path))
    (archive,) = (tmp_path / "archives").iterdir()
    tampered = gzip.compress(
        gzip.decompress(archive.read_bytes()).replace(b"\nx\r", b"\ny\r")
    )
    archive.write_bytes(tampered)
    updated_index_df = index_df.selectExpr(
        "archive", "offset", f"{len(tampered)} AS length"
    )
    with pytest.raises(PythonException, match="match its digest"):
        read_records(updated_index_df, str(tmp_path)).collect()


def test_coalesces_reads_only_across_small_gaps():
    extents = [
        ("a", 0, 10),
        ("a", 15, 10),
        ("a", 31, 10),
        ("a", 41, 500),
        ("b", 541, 1),
    ]
    groups = coalesce_extents(map(Extent._make, extents), max_gap=5, max_read=100)
    assert [len(group) for group in groups] == [2, 1, 1, 1]
