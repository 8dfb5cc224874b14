"""Tests for WARC reading and revisit resolution. All records, valid or corrupt, are synthetic."""

import gzip
from datetime import datetime, timezone

from pyspark.sql import functions as F

from starcart.llm.revisits import resolve_revisits
from starcart.llm.urls import canonical_url
from starcart.llm.warc import parse_records, read_warc
from tests.support import assert_same_rows, make_df, rows

PROFILES = "http://netpreserve.org/warc/1.1/revisit"
MONDAY = "Mon, 02 Dec 2024 00:00:00 GMT"
FRIDAY = "Fri, 06 Dec 2024 00:00:00 GMT"


def record(kind, name, url, offset_secs, http_lines, payload=b"", **fields):
    block = (
        "\r\n".join([*http_lines, "", ""]).encode("latin-1") + payload
        if http_lines
        else payload
    )
    timestamp = (
        offset_secs is not None
        and f"2025-01-01T00:{offset_secs // 60:02}:{offset_secs % 60:02}Z"
    )
    warc_fields = {
        "Type": kind,
        "Record-ID": name,
        "Target-URI": url,
        "Date": timestamp,
        **fields,
    }
    headers = [
        f"WARC-{key.replace('_', '-')}: {value}"
        for key, value in warc_fields.items()
        if value
    ]
    headers = ["WARC/1.1", *headers, f"Content-Length: {len(block)}"]
    return "\r\n".join([*headers, "", ""]).encode() + block


def response(name, url, offset_secs, *headers, status=200, payload=None, **fields):
    http_lines = [f"HTTP/1.1 {status} Reason", *headers]
    return record(
        "response",
        name,
        url,
        offset_secs,
        http_lines,
        payload or name.encode(),
        **fields,
    )


def revisit(name, url, offset_secs, *headers, profile="server-not-modified", **fields):
    http_lines = ["HTTP/1.1 304 Not Modified", *headers]
    return record(
        "revisit",
        name,
        url,
        offset_secs,
        http_lines,
        Profile=f"{PROFILES}/{profile}",
        **fields,
    )


def parse_raw_records(spark, records):
    return parse_records(make_df(spark, "record binary", [(raw,) for raw in records]))


def pairs(headers):
    return [(header["name"], header["value"]) for header in headers]


def test_canonicalizes_urls(spark):
    expected = {
        "HTTP://Example.COM:80": "http://example.com/",
        " https://u@example.com:443/A%2fb?z=%c3%a9&utm_source=x&a=1#top": (
            "https://example.com/A%2Fb?a=1&z=%C3%A9"
        ),
        "https://www.example.com:80/a/?": "https://www.example.com:80/a/",
        "http://example.com?b#c?d": "http://example.com/?b",
        "http://example.com/100%zz%": "http://example.com/100%zz%",
        "/relative": None,
        "": None,
        None: None,
    }
    urls_df = make_df(spark, "url string", [(url,) for url in expected])
    assert dict(rows(urls_df, "url", canonical_url("url"))) == expected


def test_parses_headers_and_preserves_payload_bytes(spark):
    payload = b"\xff\x00\r\n\r\nWARC/1.1\r\n\n\n\xc3" * 100_000
    headers = "X: caf\xe9,\r\n\tmore", "Y:"
    folded_record = response("a", "<http://é.example/>", 61, *headers, payload=payload)
    bare_lf_record = record(
        "response", "b", None, None, [], b"HTTP/1.0 404\nA: b:c\n\n\r\nbody"
    )
    other_records = [
        record("warcinfo", "c", None, None, [], b"k: v"),
        folded_record[:-1],
        b"",
        b"\xff",
        None,
    ]

    parsed_df = parse_raw_records(
        spark, [folded_record, bare_lf_record, *other_records]
    )

    first, second, info, truncated, *malformed = parsed_df.toArrow().to_pylist()
    assert (first["target_uri"], first["payload"]) == ("http://é.example/", payload)
    assert first["captured_at"] == datetime(2025, 1, 1, 0, 1, 1, tzinfo=timezone.utc)
    assert pairs(first["http_headers"]) == [("X", "café, more"), ("Y", "")]
    assert (second["http_status"], second["payload"]) == (404, b"\r\nbody")
    assert pairs(second["http_headers"]) == [("A", "b:c")]
    assert (info["warc_type"], info["http_status"], info["payload"]) == (
        "warcinfo",
        None,
        b"k: v",
    )
    assert truncated["truncated"] and not first["truncated"]
    assert [row["warc_type"] for row in malformed] == [None] * 3


def test_reads_plain_and_gzipped_records_and_reports_corruption(spark, tmp_path):
    payload = b"\r\n\r\nWARC/1.1\r\n" * 90_000
    records = [response(str(i), "http://a/", i, payload=payload) for i in range(3)]
    gzip_members = [gzip.compress(raw + b"\r\n\r\n") for raw in records]
    contents = {
        "plain.warc": b"\r\n\r\n".join([*records, b""]),
        "whole.warc.gz": b"".join(gzip_members),
        "cut.warc.gz": gzip_members[0] + gzip_members[1][:200],
        "other.txt": b"no archive",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)

    results_by_file = {name: [] for name in contents}
    for path, raw, error in rows(read_warc(spark, str(tmp_path))):
        results_by_file[path.rpartition("/")[2]].append(
            "error" if error else records.index(raw)
        )

    assert list(results_by_file.values()) == [
        [0, 1, 2],
        [0, 1, 2],
        [0, "error"],
        ["error"],
    ]


def test_resolves_outcome_and_original_response_for_each_revisit(spark, like_a_cluster):
    url, last_modified_url, no_validator_url, weak_etag_url = (
        f"http://example.com/{path}" for path in "abcd"
    )
    responses = [
        *[response("v1", url, 10, 'ETag: "1"', f"Last-Modified: {MONDAY}")] * 2,
        response(
            "v2",
            "HTTP://EXAMPLE.com:80/a#part",
            20,
            'etag: "2"',
            Payload_Digest="sha1:AA",
        ),
        response("u2", url, 20, 'ETag: "same time, lower id"'),
        response("error", url, 30, status=503),
        response("partial", url, 31, 'ETag: "3"', Truncated="length"),
        response("timeless", url, None),
        response("nowhere", None, 1),
        response("dated", last_modified_url, 10, f"Last-Modified: {MONDAY}"),
        response("bare", no_validator_url, 10),
        response("weak", weak_etag_url, 10, 'ETag: W/"1"'),
        record("request", "request", url, 35, ["GET /a HTTP/1.1"]),
        None,
    ]
    mismatch = "validator_mismatch"
    no_original = ("no_earlier_response", None)
    cases = [
        ((url, 11, 'ETag: "1"'), {}, ("resolved", "v1")),
        ((url, 20, 'ETag: W/"1"', f"Last-Modified: {FRIDAY}"), {}, ("resolved", "v1")),
        ((f"{url}?utm_source=x", 40, 'ETAG: "2"'), {}, ("resolved", "v2")),
        ((url, 40), {"Payload_Digest": "sha1:AA"}, ("resolved", "v2")),
        ((url, 40, 'ETag: "2"'), {"Payload_Digest": "sha1:BB"}, (mismatch, "v2")),
        ((url, 40, 'ETag: "1"'), {}, (mismatch, "v2")),
        ((url, 40), {}, ("unverified", "v2")),
        ((url, 40), {"profile": "identical-payload-digest"}, ("other_profile", None)),
        ((url, 10, 'ETag: "1"'), {}, no_original),
        ((url, None), {}, no_original),
        ((None, 40), {}, no_original),
        (("http://example.com/A", 40), {}, no_original),
        (
            (last_modified_url, 11, 'ETag: "9"', f"Last-Modified: {MONDAY}"),
            {},
            ("resolved", "dated"),
        ),
        ((last_modified_url, 11, f"Last-Modified: {FRIDAY}"), {}, (mismatch, "dated")),
        ((no_validator_url, 11), {}, ("resolved", "bare")),
        ((weak_etag_url, 11, 'ETag: "1"'), {}, (mismatch, "weak")),
    ]
    revisits = [
        revisit(f"r{i}", *args, **fields) for i, (args, fields, _) in enumerate(cases)
    ]
    records_df = parse_raw_records(spark, [*revisits, *responses, revisits[0]])

    resolved_df = resolve_revisits(
        records_df.withColumns({"url": F.lit(1), "key": F.lit(2)})
    )

    expected = [
        (
            f"r{i}",
            outcome,
            original_id,
            original_id.encode() if outcome == "resolved" else None,
        )
        for i, (_, _, (outcome, original_id)) in enumerate(cases)
    ]
    columns = ["record_id", "outcome", "original_id", "payload"]
    assert_same_rows(rows(resolved_df, *columns), [*expected, expected[0]])


def test_merges_headers_and_spreads_skewed_url_across_partitions(spark, like_a_cluster):
    original_headers = [
        "Content-Length: 4",
        "Content-Type: text/html",
        "Vary: a",
        "Vary: b",
        "X-Hop: old",
    ]
    revisit_headers = ["content-length: 0", "vary: c", "Age: 1", "Age: 2"]
    revisit_headers += ["Connection: close, X-Hop", "X-Hop: new"]
    revisits = [
        revisit(str(i), "http://a/", i, *revisit_headers) for i in range(1, 601)
    ]
    records_df = parse_raw_records(
        spark, [response("body", "http://a/", 0, *original_headers), *revisits]
    )

    resolved_df = resolve_revisits(records_df, revisits_per_task=20)
    actual = rows(resolved_df, "payload", "http_headers", F.spark_partition_id())

    merged = [("Content-Length", "4"), ("Content-Type", "text/html"), ("X-Hop", "old")]
    merged += [("vary", "c"), ("Age", "1"), ("Age", "2")]
    assert [(payload, pairs(headers)) for payload, headers, _ in actual] == [
        (b"body", merged)
    ] * 600
    assert len({partition_id for *_, partition_id in actual}) > 4


def test_empty_archive_returns_no_revisits(spark):
    assert resolve_revisits(parse_raw_records(spark, [])).collect() == []
