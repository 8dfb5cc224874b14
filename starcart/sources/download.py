"""Deduplicate a finished download to one response per page and check its completeness."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F

from starcart.operators.joins import lookup_join
from starcart.schemas import COLLECTIONS
from starcart.sources import responses
from starcart.sources.responses import PAGE_KEY_COLUMNS
from starcart.sources.scratch import ScratchSpace

log = logging.getLogger(__name__)


class IncompleteDownload(RuntimeError):
    """Raised when a page or an entire collection has no usable response."""


@dataclass(frozen=True)
class Download:
    """The chosen response per page, unusable responses, and any missing pages or collections."""

    chosen: DataFrame
    unusable: DataFrame
    missing_pages: DataFrame
    missing_collections: tuple[str, ...]

    def records(self, collection: str) -> DataFrame:
        """Return the ``products``, ``users`` or ``carts`` records with the raw table's schema."""
        return self.chosen.select(F.inline(collection))

    def traced_records(self, collection: str) -> DataFrame:
        """Return :meth:`records` with each record's source response, page and position."""
        return responses.traced_records(self.chosen, collection)

    def require_collections(self) -> None:
        """Raise :class:`IncompleteDownload` unless products, users and carts are all present."""
        if self.missing_collections:
            names = ", ".join(self.missing_collections)
            raise IncompleteDownload(f"there is no usable response at all for: {names}")

    def require_pages(self) -> None:
        """Raise :class:`IncompleteDownload` unless every page has a usable response."""
        count, example = self.missing_pages.agg(
            F.count("*"), F.min(F.struct(*PAGE_KEY_COLUMNS))
        ).first()
        if count:
            raise IncompleteDownload(
                f"{count} page(s) have no usable response, such as {example.endpoint} {example.page_id}"
            )


def parse_download(landed_df: DataFrame, scratch: ScratchSpace) -> Download:
    """Parse landed responses once into ``scratch``; warn of unusable responses or missing pages."""
    parsed_df, error_metrics = scratch.measure(
        responses.parse_responses(landed_df),
        total=F.count("problem"),
        kinds=F.collect_set("problem"),
    )
    if error_metrics.total:
        log.warning(
            "%d unusable response(s): %s",
            error_metrics.total,
            sorted(error_metrics.kinds),
        )
    return assess_download(parsed_df, scratch)


def assess_download(parsed_df: DataFrame, scratch: ScratchSpace) -> Download:
    """Build a :class:`Download` from a materialized table of checked or parsed responses."""
    observation = Observation()
    pages_df = responses.audit_pages(parsed_df).observe(
        observation,
        F.count_if("refetch").alias("missing"),
        F.collect_set(F.when(~F.col("refetch"), F.col("endpoint"))).alias("arrived"),
    )
    # Nearly every page has exactly one usable response. Joining only to the few exceptions usually
    # lets Spark avoid shuffling the large records.
    irregular_pages_df = scratch.materialize(pages_df.filter(F.col("usable") != 1))
    metrics = Row(**observation.get)
    if metrics.missing:
        log.warning("%d page(s) have no usable response", metrics.missing)
    usable_df = parsed_df.filter(F.col("problem").isNull())
    chosen_id = F.coalesce("chosen_response_id", "response_id")
    joined_df = lookup_join(
        usable_df,
        irregular_pages_df.select(*PAGE_KEY_COLUMNS, "chosen_response_id"),
        PAGE_KEY_COLUMNS,
        "left",
    )
    missing_df = irregular_pages_df.filter("refetch").select(
        *PAGE_KEY_COLUMNS, "attempts", "throttled", "malformed"
    )
    return Download(
        chosen=joined_df.filter(F.col("response_id") == chosen_id),
        unusable=responses.unusable_responses(parsed_df),
        missing_pages=missing_df,
        missing_collections=tuple(
            name for name in COLLECTIONS if name not in metrics.arrived
        ),
    )
