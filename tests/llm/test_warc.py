import gzip
import hashlib

import pytest

from roadwatch.llm import warc


@pytest.fixture(scope="module")
def pages(spark):
    big = "<p>é\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n</p>" * 9  # made to mislead a reader
    rows = [(5, "http://a/", big), (3, "http://b/\r\nX: y", big), (9, None, big), (1, "u", "small"),
            (2, "u", "small"), (4, "u", None), (6, "u", ""), (7, "u", "x" * 100), (8, "u", "x" * 99),
            (None, "u", "y" * 200), (12, "u", "z" * 3_000_000), (12, "u", "z" * 3_000_000)]
    return spark.createDataFrame([(*r, "n") for r in rows],
                                 "page_id bigint, url string, html string, digest string")


def test_round_trip(spark, pages, tmp_path):
    got = warc.archived_pages(pages, str(tmp_path / "archive")).collect()
    sha = lambda t: hashlib.sha256((t or "").encode()).hexdigest()
    expected = []
    for r in pages.collect():
        revisit = r.page_id in (5, 9)
        expected.append((r.page_id, len((r.html or "").encode()), sha(r.html),
                         "revisit" if revisit else "response", 3 if revisit else None))
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)


def test_header_filters_reach_the_reader(spark, pages, tmp_path):
    warc.write_archive(pages, str(tmp_path / "archive"))
    records = warc.read_archive(spark, str(tmp_path / "archive"))
    assert records.where("record_type = 'revisit'").count() == 2
    assert {r.record_id for r in records.where("target_uri like 'http://b/%'").collect()} == {
        "urn:page:3"}
    reader = warc.WarcReader(str(tmp_path / "archive"), True)
    left = list(reader.pushFilters([warc.EqualTo(("record_type",), "revisit"),
                                    warc.EqualTo(("payload_length",), 5)]))
    assert len(left) == 1
    assert sum(len(list(reader.read(p))) for p in reader.partitions()) == 2
    bare = warc.read_archive(spark, str(tmp_path / "archive"), payload=False)
    assert bare.where("payload is not null").count() == 0 and bare.count() == 12


def test_plain_and_member_wise_archives(spark, tmp_path):
    record = (b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x>\r\n"
              b"Content-Length: 4\r\n\r\nab\r\n\r\n\r\n")
    (tmp_path / "one.warc").write_bytes(record * 2)
    (tmp_path / "two.warc.gz").write_bytes(gzip.compress(record) * 3)
    rows = warc.read_archive(spark, str(tmp_path)).collect()
    assert [bytes(r.payload) for r in rows] == [b"ab\r\n"] * 5


def test_empty_table(pages, tmp_path):
    assert warc.archived_pages(pages.where("false"), str(tmp_path / "archive")).collect() == []
