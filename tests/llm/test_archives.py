"""Tests for ARC to WARC conversion. All archives, including the corrupt ones, are synthetic."""

import gzip
import hashlib
import io
import zlib

import pytest

from revisit.llm.archive_formats import (
    iter_arc_records,
    create_archive,
    build_warc_record,
    iter_warc_records,
)
from revisit.llm.archives import convert_arc, http_header, read_warc, resolve_revisits
from revisit.schema import InputError
from tests.support import SimulatedCrash, collect_sorted_rows

HTTP_HEADER_TEMPLATE = b"HTTP/1.0 200 OK\r\nX-Rank: %d\r\n\r\n"
# A payload that mimics a record boundary in both ARC and WARC.
ADVERSARIAL_PAYLOAD = (
    b"\r\n\r\nWARC/1.1\r\n\nhttp://no.example/ 1.2.3.4 19990101000000 text/html 5\n"
    + bytes(range(256))
)
LARGE_PAYLOAD = bytes(range(251)) * 20_000


def arc(version, *records):
    v2_fields = " 200 - - 0 old.arc" if version == 2 else ""
    version_block = f"{version} 0 Someone\nthe legend of the fields\n".encode()
    records = [
        ("filedesc://old.arc 0.0.0.0 19960923142103 text/plain", version_block),
        *records,
    ]
    return b"".join(
        f"{header}{v2_fields} {len(body)}\n".encode("latin-1") + body + b"\n"
        for header, body in records
    )


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("arc") / "old crawl"
    (source_dir / "later").mkdir(parents=True)
    arc_v1 = arc(
        1,
        (
            "http://a.example/two words/é 10.0.0.1 19970101120000 text/html",
            HTTP_HEADER_TEMPLATE % 1 + ADVERSARIAL_PAYLOAD,
        ),
        ("dns:a.example 10.0.0.53 199701011200 text/dns", b"a.example. IN A 10.0.0.1"),
        ("ftp://a.example/file 0.0.0.0 19970101120000999 no-type", ADVERSARIAL_PAYLOAD),
        *[
            (
                "http://a.example/small 10.0.0.1 19970101120000 text/html",
                HTTP_HEADER_TEMPLATE % 1 + b"x" * 99,
            )
        ]
        * 2,
        *[
            (
                "http://a.example/twice 10.0.0.1 19970101120000 text/html",
                HTTP_HEADER_TEMPLATE % 1 + b"x" * 100,
            )
        ]
        * 2,
    )
    arc_v2 = arc(
        2,
        (
            "http://b.example/ 10.0.0.2 19961231235959 text/html",
            b"HTTP/1.0 200 OK\n\n" + ADVERSARIAL_PAYLOAD,
        ),
        (
            "http://b.example/empty 10.0.0.2 19961231235959 text/html",
            HTTP_HEADER_TEMPLATE % 2,
        ),
        (
            "http://b.example/huge 10.0.0.2 19961231235959 text/html",
            HTTP_HEADER_TEMPLATE % 2 + LARGE_PAYLOAD,
        ),
    )
    (source_dir / "crawl.arc").write_bytes(arc_v1)
    (source_dir / "later" / "crawl.arc.gz").write_bytes(
        gzip.compress(arc_v2[:500]) + gzip.compress(arc_v2[500:])
    )
    return str(source_dir)


def test_arc_v1_and_v2_payloads_round_trip(spark, source, tmp_path):
    report = convert_arc(spark, source, f"{tmp_path}/warc")
    records = resolve_revisits(read_warc(spark, f"{tmp_path}/warc")).filter(
        "record_type != 'warcinfo'"
    )

    assert collect_sorted_rows(report, "n_records", "n_revisits") == [(4, 0), (8, 2)]
    assert collect_sorted_rows(
        records, "url", "record_type", "ip", "original.url", "payload"
    ) == [
        ("dns:a.example", "response", "10.0.0.53", None, b"a.example. IN A 10.0.0.1"),
        ("ftp://a.example/file", "resource", None, None, ADVERSARIAL_PAYLOAD),
        *[("http://a.example/small", "response", "10.0.0.1", None, b"x" * 99)] * 2,
        ("http://a.example/twice", "response", "10.0.0.1", None, b"x" * 100),
        (
            "http://a.example/twice",
            "revisit",
            "10.0.0.1",
            "http://a.example/twice",
            b"x" * 100,
        ),
        (
            "http://a.example/two%20words/%E9",
            "revisit",
            "10.0.0.1",
            "http://b.example/",
            ADVERSARIAL_PAYLOAD,
        ),
        ("http://b.example/", "response", "10.0.0.2", None, ADVERSARIAL_PAYLOAD),
        ("http://b.example/empty", "response", "10.0.0.2", None, b""),
        ("http://b.example/huge", "response", "10.0.0.2", None, LARGE_PAYLOAD),
    ]


def test_generated_warc_headers_are_deterministic(spark, source, tmp_path):
    for name in ("once", "again"):
        convert_arc(
            spark,
            source,
            f"{tmp_path}/{name}",
            precedence=http_header("x-rank").cast("int"),
        )
    first, second = (
        {gz.name: gz.read_bytes() for gz in tmp_path.glob(f"{name}/*.gz")}
        for name in ("once", "again")
    )
    assert first == second

    compressed = max(first.values(), key=len)
    (info, fields), (revisit, http_headers), *_ = iter_warc_records(
        io.BytesIO(gzip.decompress(compressed)), "converted"
    )
    assert zlib.decompressobj(31).decompress(compressed).count(b"WARC/1.1") == 1
    assert (info["warc-type"], info["warc-date"]) == (
        "warcinfo",
        "1996-09-23T14:21:03Z",
    ) and b"2 0 Someone" in fields
    assert (revisit["warc-date"], revisit["warc-refers-to-date"]) == (
        "1996-12-31T23:59:59Z",
        "1997-01-01T12:00:00Z",
    )
    assert (
        revisit["warc-payload-digest"]
        == f"sha256:{hashlib.sha256(ADVERSARIAL_PAYLOAD).hexdigest()}"
    )
    assert (
        revisit["warc-warcinfo-id"]
        == info["warc-record-id"]
        != revisit["warc-record-id"]
    )
    assert (
        revisit["warc-record-id"].startswith("<urn:uuid:")
        and http_headers == b"HTTP/1.0 200 OK\n\n"
    )
    with pytest.raises(FileExistsError):
        convert_arc(spark, source, f"{tmp_path}/once")


def test_empty_source_directory_returns_no_records(spark, tmp_path):
    assert convert_arc(spark, str(tmp_path), f"{tmp_path}/warc").isEmpty()
    assert resolve_revisits(read_warc(spark, f"{tmp_path}/warc")).isEmpty()


@pytest.mark.parametrize(
    ("content", "message"),
    [
        (arc(3), "no version block of version 1 or 2"),
        (
            b"http://a.example/ 1.2.3.4 19970101120000 text/html 1\nx\n",
            "no version block",
        ),
        (
            arc(2) + b"http://a.example/ 1.2.3.4 19970101120000 text/html 1\nx\n",
            "5 of 10 fields",
        ),
        (
            arc(1) + b"http://a.example/ 1.2.3.4 19970101120000 text/html 9\nx",
            "1 of 9 declared bytes",
        ),
        (
            arc(1) + b"http://a.example/ 1.2.3.4 19970101120000 text/html -1\n",
            "not a length",
        ),
        (
            arc(1, ("http://a.example/ 1.2.3.4 19971301120000 text/html", b"x")),
            "record 1 of old.arc is damaged",
        ),
    ],
)
def test_corrupt_arc_record_raises_descriptive_error(content, message):
    with pytest.raises(InputError, match=message):
        list(iter_arc_records(io.BytesIO(content), "old.arc"))


@pytest.mark.parametrize(
    ("damage", "message"),
    [(b"Block", "match its digest"), (b"longer block", "declared length")],
)
def test_corrupt_warc_record_raises_input_error(damage, message):
    content = build_warc_record({"WARC-Type": "resource"}, b"block").replace(
        b"\nblock", b"\n" + damage
    )
    with pytest.raises(InputError, match=message):
        list(iter_warc_records(io.BytesIO(content), "new.warc"))


def test_failed_task_leaves_no_partial_archive(tmp_path):
    with pytest.raises(SimulatedCrash), create_archive(
        f"file:{tmp_path}/a.warc.gz"
    ) as output:
        output.write(b"half")
        raise SimulatedCrash
    assert not list(tmp_path.glob("*.gz"))


@pytest.mark.parametrize("version", [1, 2])
@pytest.mark.parametrize("content_type", ["text/html; charset=latin-1; level=1", ""])
def test_parses_arc_header_with_spaces_in_fields_or_empty_content_type(
    version, content_type
):
    header = (
        f"http://a.example/of the 19950101 issue 10.0.0.1 19970101120000 {content_type}"
    )
    _, record = iter_arc_records(
        io.BytesIO(arc(version, (header, b"body"))), "spaced.arc"
    )
    assert record.url == "http://a.example/of%20the%2019950101%20issue"
    assert (record.ip, record.date, record.content_type) == (
        "10.0.0.1",
        "1997-01-01T12:00:00Z",
        content_type,
    )
