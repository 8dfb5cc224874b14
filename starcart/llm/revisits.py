"""Resolve "not modified" WARC revisit records to their original responses.

When a server answers a conditional request with 304, the archive stores a revisit record without a
payload. The page is restored from the latest earlier full response for the same URL, provided that
the 304 validates that version. Headers are updated as in an HTTP cache (RFC 9111, 3.2 and 4.3.4).

The as-of join uses only keys and timestamps. Payloads are shuffled once, at the end.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcart.llm.urls import canonical_url
from starcart.operators.joins import lookup_join
from starcart.operators.ordered import latest_value, with_running_aggregates_per_key
from starcart.sources.scratch import ScratchSpace, materialize

RESOLVED = "resolved"
OTHER_PROFILE = "other_profile"
NO_EARLIER_RESPONSE = "no_earlier_response"
VALIDATOR_MISMATCH = "validator_mismatch"
UNVERIFIED = "unverified"

# Headers that a 304 may not change: they are hop-by-hop or describe the stored payload.
PROTECTED_HEADERS = (
    "connection",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)


def resolve_revisits(records: DataFrame, revisits_per_task: int = 2_000) -> DataFrame:
    """Return one row per revisit in the output of :func:`starcart.llm.warc.parse_records`.

    Each row has the revisit's ``record_id, target_uri, url, captured_at``, an ``outcome``, and the
    ``original_id`` and ``original_at`` of the latest full response (status 200, not truncated)
    captured strictly before it under the same canonical ``url``. Timestamp ties are broken by the
    highest record id. A ``resolved`` revisit also has the merged ``http_headers`` and the
    ``payload``. The other outcomes are:

    - ``other_profile``: the record is not a server-not-modified revisit.
    - ``no_earlier_response``: none exists, or the revisit has no usable URL or timestamp.
    - ``validator_mismatch``: the payload digests or ETags differ, or an ETag is missing and the
      Last-Modified dates differ. There is no fallback to older responses.
    - ``unverified``: validators exist, but none is present on both sides.

    Responses are deduplicated, but duplicate revisits each produce a row. A response referenced
    by more than ``revisits_per_task`` revisits is replicated across several tasks.
    """
    spark = records.sparkSession
    with ScratchSpace(spark) as scratch:
        revisits = materialize(_with_original_keys(records, scratch), "revisits")
    response = F.struct(
        "record_id", "captured_at", "payload_digest", "http_headers", "payload"
    )
    originals = records.filter(_is_full_response()).select(
        _key(), response.alias("old")
    )
    joined = _join_originals(
        revisits, originals.dropDuplicates(["key"]), revisits_per_task
    )

    is_resolved = F.col("outcome") == RESOLVED
    headers = merge_headers(F.col("old.http_headers"), F.col("new.http_headers"))
    return joined.withColumn(
        "outcome", _resolution_outcome(F.col("old"), F.col("new"))
    ).select(
        "record_id",
        "new.target_uri",
        "url",
        "captured_at",
        "outcome",
        F.col("old.record_id").alias("original_id"),
        F.col("old.captured_at").alias("original_at"),
        F.when(is_resolved, headers).alias("http_headers"),
        F.when(is_resolved, F.col("old.payload")).alias("payload"),
    )


def merge_headers(stored: Column, incoming: Column) -> Column:
    """Return the stored headers that a 304 does not replace, followed by its permitted headers.

    Names are compared case-insensitively. ``PROTECTED_HEADERS`` and headers listed in the 304's
    ``Connection`` header are not permitted as updates.
    """
    stored, incoming = (
        F.coalesce(headers, F.array()) for headers in (stored, incoming)
    )

    def is_permitted(header: Column) -> Column:
        def contains_header_name(value: Column) -> Column:
            return F.array_contains(
                F.split(F.lower(value), r"\s*,\s*"), _header_name(header)
            )

        is_listed = F.exists(_values(incoming, "connection"), contains_header_name)
        return ~_header_name(header).isin(*PROTECTED_HEADERS) & ~is_listed

    def apply_updates(updates: Column) -> Column:
        def is_retained(header: Column) -> Column:
            return F.forall(
                updates, lambda update: _header_name(update) != _header_name(header)
            )

        return F.concat(F.filter(stored, is_retained), updates)

    # Wrap in a single-element array so Spark computes the permitted headers once per row.
    return F.transform(F.array(F.filter(incoming, is_permitted)), apply_updates)[0]


def _is_full_response() -> Column:
    is_complete = ~F.coalesce("truncated", F.lit(False))
    return (
        (F.col("warc_type") == "response") & (F.col("http_status") == 200) & is_complete
    )


def _key() -> Column:
    """Build a surrogate key that identifies a capture even if record ids are missing or reused."""
    composite_key = F.concat_ws(
        "\n", "record_id", "target_uri", F.unix_micros("captured_at")
    )
    return F.unhex(F.md5(composite_key)).alias("key")


def _with_original_keys(records: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return each revisit with the ``key`` of the latest earlier full response for its URL."""
    is_revisit = F.col("warc_type") == "revisit"
    profile_matches = F.col("profile").endswith("/revisit/server-not-modified")
    is_not_modified = F.coalesce(
        profile_matches, F.col("http_status") == 304, F.lit(False)
    )
    revisit = F.struct(
        "target_uri",
        "payload_digest",
        "http_headers",
        is_not_modified.alias("is_not_modified"),
    )
    timeline = records.filter(is_revisit | _is_full_response()).select(
        canonical_url("target_uri").alias("url"),
        "captured_at",
        (~is_revisit).alias("is_response"),
        "record_id",
        F.when(~is_revisit & F.col("captured_at").isNotNull(), _key()).alias("own_key"),
        F.when(is_revisit, revisit).alias("new"),
    )
    # Revisits sort before responses with the same timestamp, so they match only earlier ones.
    order_by = ["captured_at", "is_response", "record_id", "own_key"]
    with_latest = with_running_aggregates_per_key(
        timeline, "url", order_by, scratch, latest=latest_value("own_key")
    )
    join_key = F.when(
        F.col("url").isNotNull() & F.col("new.is_not_modified"), F.col("latest")
    )
    revisits = with_latest.filter(~F.col("is_response"))
    return revisits.select(
        "record_id", "url", "captured_at", "new", join_key.alias("key")
    )


def _join_originals(
    revisits: DataFrame, originals: DataFrame, rows_per_task: int
) -> DataFrame:
    """Left-join on ``key``, salting skewed keys and replicating only their originals."""
    keyed_revisits = revisits.filter(F.col("key").isNotNull())
    salt_counts = keyed_revisits.groupBy("key").agg(
        F.ceil(F.count("*") / rows_per_task).alias("copies")
    )
    skewed_keys = materialize(
        salt_counts.filter(F.col("copies") > 1), "popular-responses"
    )
    salt = F.pmod(F.xxhash64("record_id", "captured_at"), F.col("copies"))
    salted = (
        lookup_join(keyed_revisits, skewed_keys, "key")
        .withColumn("salt", salt)
        .drop("copies")
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    replicated = (
        originals.join(skewed_keys, "key").withColumn("salt", all_salts).drop("copies")
    )
    return (
        lookup_join(keyed_revisits, skewed_keys, "key", "left_anti")
        .join(originals, "key")
        .unionByName(salted.join(replicated, ["key", "salt"]).drop("salt"))
        .unionByName(revisits.filter(F.col("key").isNull()), allowMissingColumns=True)
    )


def _resolution_outcome(original: Column, revisit: Column) -> Column:
    old_etag, new_etag = (
        _header_value(record, "etag") for record in (original, revisit)
    )
    old_date, new_date = (
        _header_value(record, "last-modified") for record in (original, revisit)
    )
    # A weak ETag in the 304 also matches the strong ETag of the same value, but not the reverse.
    etags_match = new_etag.isin(old_etag, F.concat(F.lit("W/"), old_etag))
    digests_match = _digests_agree(
        original["payload_digest"], revisit["payload_digest"]
    )
    is_match = F.coalesce(etags_match, old_date == new_date, digests_match)
    has_no_validator = F.coalesce(old_etag, new_etag, old_date, new_date).isNull()
    outcome = F.when(F.coalesce(is_match, has_no_validator), RESOLVED).when(
        ~is_match, VALIDATOR_MISMATCH
    )
    return (
        F.when(~revisit["is_not_modified"], OTHER_PROFILE)
        .when(original.isNull(), NO_EARLIER_RESPONSE)
        .when(~digests_match, VALIDATOR_MISMATCH)
        .otherwise(outcome.otherwise(UNVERIFIED))
    )


def _digests_agree(left: Column, right: Column) -> Column:
    """Compare two digests. Return null unless both exist and share an algorithm and encoding."""
    left, right = F.lower(left), F.lower(right)
    same_algorithm = F.substring_index(left, ":", 1) == F.substring_index(right, ":", 1)
    return F.when(same_algorithm & (F.length(left) == F.length(right)), left == right)


def _header_name(header: Column) -> Column:
    return F.lower(header["name"])


def _values(headers: Column, name: str) -> Column:
    return F.filter(headers, lambda header: _header_name(header) == name)["value"]


def _header_value(record: Column, name: str) -> Column:
    return F.get(_values(record["http_headers"], name), 0)
