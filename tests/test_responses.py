"""Tests for parsing landed JSON responses. The malformed bodies are synthetic test data."""

import json

import pytest
from starcart.sources import queries, responses
from tests.support import make_raw_df, response, rows, sorted_rows, write_shop

VALID_BODY = '{"carts": [{"id": 1}], "skip": 0}'
INCOMPLETE_JSON_REASON = "not a complete JSON object"
MISSING_ARRAY_REASON = "no array under the endpoint's name"


@pytest.mark.parametrize("read", [responses.check_responses, responses.parse_responses])
def test_invalid_responses_report_failure_reason(spark, read):
    expected = {
        ("carts", VALID_BODY, 200): None,
        ("carts", ' {\n"carts" : [\n]}\n', 200): None,
        ("carts", VALID_BODY, None): "connection broke",
        ("carts", VALID_BODY, 429): "status 429",
        ("Carts", VALID_BODY, 200): "unknown endpoint",
        ("carts", None, 200): "no body",
        ("users", VALID_BODY, 200): MISSING_ARRAY_REASON,
        ("carts", '{"carts": null}', 200): MISSING_ARRAY_REASON,
        ("carts", '{"Carts": []}', 200): MISSING_ARRAY_REASON,
        ("carts", '{"carts": {"id": 1}}', 200): MISSING_ARRAY_REASON,
        ("carts", '{"carts": "[]"}', 200): MISSING_ARRAY_REASON,
        ("carts", "", 200): INCOMPLETE_JSON_REASON,
        ("carts", "<html>busy</html>", 200): INCOMPLETE_JSON_REASON,
        ("carts", VALID_BODY[:-1], 200): INCOMPLETE_JSON_REASON,
        ("carts", VALID_BODY + "}", 200): INCOMPLETE_JSON_REASON,
        ("carts", VALID_BODY + '], "whole": true} junk', 200): INCOMPLETE_JSON_REASON,
        ("carts", VALID_BODY + '], "whole": 0} junk', 200): INCOMPLETE_JSON_REASON,
        ("carts", f"{VALID_BODY}, {VALID_BODY}", 200): INCOMPLETE_JSON_REASON,
        ("carts", f"[{VALID_BODY}]", 200): INCOMPLETE_JSON_REASON,
        ("carts", "{'carts': []}", 200): INCOMPLETE_JSON_REASON,
    }
    raw_responses = [
        response(1, endpoint, 1, body, status) for endpoint, body, status in expected
    ]
    validated = read(make_raw_df(spark, "api_responses", raw_responses))
    reasons = [reason for (reason,) in rows(validated, "problem")]
    assert dict(zip(expected, reasons, strict=True)) == expected


@pytest.mark.parametrize("read", [responses.check_responses, responses.parse_responses])
def test_truncated_bodies_are_invalid(spark, read):
    body = json.dumps(
        {"carts": [{"id": 1, "products": [{"id": 2}]}, {"note": "]}"}], "skip": 10}
    )
    raw_responses = [
        response(end, "carts", 1, body[:end]) for end in range(len(body) + 1)
    ]
    validated = read(make_raw_df(spark, "api_responses", raw_responses))
    valid_responses = validated.filter("problem IS NULL")
    assert rows(valid_responses, "response_id", "record_count") == [(len(body), 2)]


def test_unparseable_field_does_not_affect_other_fields(spark, tmp_path):
    carts = [
        {
            "id": 1,
            "userId": "x",
            "products": [{"id": 5, "quantity": "two", "price": 3}, {"id": 6}],
        },
        None,
        7,
        {"id": 2, "products": "none"},
        {
            "extra": {"id": 9},
            "total": [1],
            "id": 3,
            "products": [None, {"quantity": 4}],
        },
    ]
    (tmp_path / "carts.json").write_text(json.dumps({"carts": carts}))
    assert sorted_rows(
        queries.explode_landed_carts(spark, str(tmp_path)).drop("response_id")
    ) == [
        (1, 1, 1, None, 5, None, 3.0, None),
        (1, 2, 1, None, 6, None, None, None),
        (5, 1, 3, None, None, None, None, None),
        (5, 2, 3, None, None, 4, None, None),
    ]


def test_malformed_line_does_not_affect_other_cart_lines(spark, tmp_path):
    entries = [{"id": 1, "quantity": 2.0}, 5, [], {"id": 2**62 + 1, "quantity": 2.5}]
    (tmp_path / "carts.json").write_text(
        json.dumps({"carts": [{"id": 7.0, "products": entries}]})
    )
    lines = queries.explode_landed_carts(spark, str(tmp_path))
    assert sorted_rows(lines, "line_no", "pedido_id", "produto_id", "quantidade") == [
        (1, 7, 1, 2),
        (2, 7, None, None),
        (3, 7, None, None),
        (4, 7, 2**62 + 1, None),
    ]


def test_empty_files_count_as_attempts_and_files_without_ids_get_distinct_ids(
    spark, tmp_path
):
    landing_dir = tmp_path / "a landing 100%"
    landing_dir.mkdir()
    for name in ("products", "users", "carts", "carts-1"):
        (landing_dir / f"{name}.json").write_text(
            json.dumps({name.partition("-")[0]: [{"id": 1}]})
        )
    (landing_dir / "carts-2-4.json").touch()

    audit = queries.fetch_audit(spark, str(landing_dir))

    assert rows(audit.filter("refetch")) == [("carts", 2, 1, 0, 1, 0, None, None, True)]
    assert len(set(rows(audit.filter("NOT refetch"), "chosen_response_id"))) == 4


def test_schema_audit_detects_new_fields_and_type_changes(spark, tmp_path, caplog):
    first_valid_body = """{"carts": [7, null, {}, {"id": "x", "\\u0069d": 1, "products": [
        {"id": 5, "price": "3"}, {"id": 6, "tags": [["a"], []]}, null
    ]}]}"""
    raw_responses = [
        response(1, "carts", 1, '{"carts": [{"lost": 1}'),
        response(2, "carts", 1, first_valid_body),
        response(3, "carts", 1, '{"carts": [{"superseded": 1}]}'),
        response(4, "carts", 2, '{"carts": [{"id": 2.5, "ID": true, "total": null}]}'),
        response(5, "users", 1, '{"users": [{"age": 30}, {"age": "30"}]}'),
    ]
    shop = write_shop(tmp_path / "in", api_responses=raw_responses)

    fields = queries.audit_response_schema(spark, shop, f"{tmp_path}/out")

    assert sorted_rows(fields) == [
        ("carts", "ID", "boolean", 1, 1, 4, 3),
        ("carts", "id", "number", 2, 2, 2, 3),
        ("carts", "products", "array", 1, 1, 2, 3),
        ("carts", "products[]", "null", 1, 1, 2, 3),
        ("carts", "products[]", "object", 2, 1, 2, 3),
        ("carts", "products[].id", "number", 2, 1, 2, 3),
        ("carts", "products[].price", "string", 1, 1, 2, 3),
        ("carts", "products[].tags", "array", 1, 1, 2, 3),
        ("carts", "products[].tags[]", "array", 2, 1, 2, 3),
        ("carts", "products[].tags[][]", "string", 1, 1, 2, 3),
        ("carts", "total", "null", 1, 1, 4, 3),
        ("users", "age", "number", 1, 1, 5, 2),
        ("users", "age", "string", 1, 1, 5, 2),
    ]
    uncovered = dict(
        rows(spark.read.parquet(f"{tmp_path}/out/uncovered"), "path", "problem")
    )
    assert uncovered.pop("products[].price") == "other type"
    assert sorted(uncovered) == [
        "ID",
        *(f"products[].tags{'[]' * depth}" for depth in range(3)),
    ]
    assert "5 field type(s)" in caplog.text


def test_missing_landing_directory_error_includes_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        responses.read_responses(spark, f"{tmp_path}/nowhere")
