"""Fetch pages from a paginated JSON API on the executors, with retries and restart support.

A page is keyed by ``(resource_id, page_offset, page_limit)``. Responses are persisted to a landing
table before they are read, so downstream steps and restarts never refetch a landed page.
"""

import math
import sys
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from http.client import HTTPException
from typing import Protocol
from urllib.error import HTTPError
from urllib.request import urlopen

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import zero_if_null, safe_divide
from tallyhouse.operators.intervals import repeat_rows
from tallyhouse.operators.joins import join_groups
from tallyhouse.plans.scratch import materialize
from tallyhouse.plans.shaping import broadcast_if_small
from tallyhouse.plans.shipping import pickle_module_by_value
from tallyhouse.sources.envelope import OUTCOME_OK, decode_envelopes
from tallyhouse.sources.schemas import SCHEMAS
from tallyhouse.sources.stored import StoredTable

PAGE_KEY_COLUMNS = ["resource_id", "page_offset", "page_limit"]
DEFAULT_LIMIT = 2000
# Any page can report the total record count. If the first does not, probe the first 8, then the first 64.
_PROBE_PAGE_COUNTS = (1, 8, 64)

Response = tuple[int | None, str | None]


class PageService(Protocol):
    """Interface for fetching pages. An interruption may lose up to ``pages_per_commit`` uncommitted responses."""

    pages_per_commit: int

    def respond(self, pages: DataFrame, attempt: int) -> DataFrame:
        """Return at most one response per page, in the ``salary_pages`` schema. ``attempt`` is 1-based."""


def http_get(url: str, timeout: float) -> Response:
    """Send an unauthenticated GET and return the status and body. Either is None if unavailable."""
    try:
        with urlopen(url, timeout=timeout) as response:
            return response.status, response.read().decode(
                response.headers.get_content_charset("utf-8")
            )
    except HTTPError as error:
        return error.code, None
    except (OSError, HTTPException, UnicodeError):
        return None, None


@dataclass(frozen=True)
class HttpPageService:
    """Client for an API at ``url`` that takes ``resource_id``, ``limit`` and ``offset`` query parameters.

    At most ``connections`` requests run concurrently. Retries use exponential backoff: the first
    waits ``backoff_seconds``, and the delay doubles with each further retry.
    """

    url: str
    connections: int = 8
    timeout_seconds: float = 30.0
    backoff_seconds: float = 1.0
    pages_per_commit: int = 10_000
    get: Callable[[str, float], Response] = http_get

    def page_url(self) -> Column:
        """Build a page's URL, preserving query parameters already in ``url``, such as a sort order."""
        base_url = F.lit(f"{self.url}{'&' if '?' in self.url else '?'}")
        query_params = F.url_encode("resource_id"), "page_limit", "page_offset"
        return F.format_string(
            "%sresource_id=%s&limit=%d&offset=%d", base_url, *query_params
        )

    def respond(self, pages: DataFrame, attempt: int) -> DataFrame:
        """Request each page once, from the executors."""
        # Capture plain values in the closure, since serializing self would pull in the whole package.
        get, timeout = self.get, self.timeout_seconds
        delay_seconds = self.backoff_seconds * 2 ** (attempt - 2) if attempt > 1 else 0

        def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            time.sleep(delay_seconds)
            for batch in batches:
                for page in batch.to_dict("records"):
                    now = datetime.now(timezone.utc).replace(tzinfo=None)
                    status, body = get(page.pop("url"), timeout)
                    yield pd.DataFrame(
                        [
                            {
                                **page,
                                "fetched_at": now,
                                "http_status": status,
                                "body": body,
                            }
                        ]
                    )

        pickle_module_by_value(__name__)
        pages_with_urls = pages.select(
            *PAGE_KEY_COLUMNS, self.page_url().alias("url")
        ).repartition(self.connections, *PAGE_KEY_COLUMNS)
        schema_without_id = SCHEMAS["salary_pages"][1:]
        responses = pages_with_urls.mapInPandas(fetch_partition, schema_without_id)
        return responses.select(
            F.xxhash64(*PAGE_KEY_COLUMNS, "fetched_at").alias("fetch_id"), "*"
        )


@dataclass(frozen=True)
class ReplayPageService:
    """Replays logged fetches: attempt n returns a page's nth fetch, or no response if there is none."""

    fetches: DataFrame
    # Use a single batch: replaying is cheap, whereas each extra batch would rescan the log.
    pages_per_commit = sys.maxsize

    def first_pages(self) -> DataFrame:
        """Return each logged resource's page at offset 0 with its most common limit, even if that page is unlogged."""
        most_common_limit = F.mode("page_limit", deterministic=True).alias("page_limit")
        return self.fetches.groupBy("resource_id").agg(
            F.lit(0).cast("bigint").alias("page_offset"), most_common_limit
        )

    def respond(self, pages: DataFrame, attempt: int) -> DataFrame:
        """Return the logged fetches for this attempt, ranking only metadata columns to avoid sorting bodies."""
        attempt_number = F.row_number().over(
            Window.partitionBy(PAGE_KEY_COLUMNS).orderBy("fetched_at", "fetch_id")
        )
        attempt_fetches = self.fetches.select(
            *PAGE_KEY_COLUMNS, "fetch_id", attempt_number.alias("nth")
        ).where(F.col("nth") == attempt)
        fetch_ids = materialize(
            attempt_fetches.join(pages, PAGE_KEY_COLUMNS, "semi").select("fetch_id")
        )
        return self.fetches.join(broadcast_if_small(fetch_ids), "fetch_id", "semi")


class LandingTable:
    """A persistent fetch log with one row per response. Bodies are stored only for successful responses.

    A response is successful if it has status 200 and its body contains a records array, even an empty one.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._log = StoredTable(spark, location)

    def fetch(
        self, pages: DataFrame, service: PageService, max_attempts: int = 3
    ) -> DataFrame:
        """Fetch pages that have not landed, retrying each until it succeeds or has ``max_attempts`` responses.

        A failed page does not block the others, and a later call with a higher ``max_attempts`` retries it.
        Returns the ``status`` of the pages.
        """
        pages = materialize(pages.select(PAGE_KEY_COLUMNS).distinct())
        for attempt in range(1, max_attempts + 1):
            for batch in self._waves(pages, attempt, service.pages_per_commit):
                self._log.append(_validate_responses(service.respond(batch, attempt)))
        return self.status(pages)

    def fetch_lists(
        self,
        first_pages: DataFrame,
        service: PageService,
        pages: int | None = None,
        max_attempts: int = 3,
    ) -> DataFrame:
        """Paginate each resource from its start page to the end, or for at most ``pages`` pages.

        Pagination stops at the reported total. A resource that reports no total is fetched in growing
        batches, until a partial or empty page marks the end or a whole batch returns no records.

        Returns the ``status`` of the pages, plus each resource's ``list_total``. The total is null if it
        was neither reported nor inferred, in which case any number of pages may remain.
        """
        start_pages = materialize(first_pages.select(PAGE_KEY_COLUMNS).distinct())
        lists = start_pages.withColumn("list_total", F.lit(None).cast("bigint"))
        max_pages = F.lit(pages)
        for probe_count in _PROBE_PAGE_COUNTS:
            lists_without_total = lists.where(F.col("list_total").isNull())
            if probe_count > 1 and lists_without_total.isEmpty():
                break
            self.fetch(
                _generate_next_pages(
                    lists_without_total, F.least(F.lit(probe_count), max_pages)
                ),
                service,
                max_attempts,
            )
            lists = materialize(
                start_pages.join(self._totals("list_total"), "resource_id", "left")
            )
        lists = self._seek_ends(lists, service, max_pages, max_attempts)
        remaining_pages = F.ceil(
            safe_divide(
                F.col("list_total") - F.col("page_offset"),
                F.greatest("page_limit", F.lit(0)),
            )
        )
        page_count = F.when(F.col("list_total").isNull(), F.col("tried")).otherwise(
            F.greatest(remaining_pages, F.lit(1))
        )
        status = self.fetch(
            _generate_next_pages(lists, F.least(page_count, max_pages)),
            service,
            max_attempts,
        )
        return join_groups(
            status,
            lists.select("resource_id", "list_total").distinct(),
            ["resource_id"],
        )

    def status(self, pages: DataFrame) -> DataFrame:
        """Return each page's ``attempts`` and the ID and size of its successful response (null if there is none)."""
        is_success = F.col("record_count").isNotNull()
        outcomes = (
            self._log.read()
            .groupBy(PAGE_KEY_COLUMNS)
            .agg(
                F.count("*").cast("int").alias("attempts"),
                F.max(F.when(is_success, F.col("fetch_id"))).alias("fetch_id"),
                F.max("record_count").alias("record_count"),
                F.max("body_chars").alias("body_chars"),
            )
        )
        return pages.join(outcomes, PAGE_KEY_COLUMNS, "left").withColumn(
            "attempts", zero_if_null("attempts")
        )

    def landed_pages(self) -> DataFrame:
        """Return the raw successful responses in the ``salary_pages`` schema."""
        return self._successes().select(SCHEMAS["salary_pages"].names)

    def _successes(self) -> DataFrame:
        return self._log.read().where(F.col("record_count").isNotNull())

    def _totals(self, name: str) -> DataFrame:
        pages_by_resource = (
            self._successes().where(F.col("total").isNotNull()).groupBy("resource_id")
        )
        return pages_by_resource.agg(F.min_by("total", "page_offset").alias(name))

    def _seek_ends(
        self, lists: DataFrame, service: PageService, most: Column, max_attempts: int
    ) -> DataFrame:
        """Double the pages ``tried`` per resource until its ``list_total`` is known or it returns no new records."""
        previous_count, probe_count = _PROBE_PAGE_COUNTS[-2:]
        lists = lists.withColumn("tried", F.lit(probe_count))
        limit = F.col("page_limit").cast("bigint")
        while not (
            lists_without_total := lists.where(
                F.col("list_total").isNull() & (F.col("tried") == probe_count)
            )
        ).isEmpty():
            status = self.fetch(
                _generate_next_pages(lists_without_total, F.least("tried", most)),
                service,
                max_attempts,
            )
            bounds = _get_pagination_bounds(status).join(
                self._totals("announced"), "resource_id", "left"
            )
            total = F.coalesce("list_total", "announced", "end")
            has_new_records = (limit > 0) & (
                F.col("last_offset") >= F.col("page_offset") + previous_count * limit
            )
            previous_count = probe_count
            probe_count = 2 * probe_count
            column_updates = {
                "list_total": total,
                "tried": F.when(has_new_records, probe_count).otherwise(F.col("tried")),
            }
            lists = materialize(
                lists.join(bounds, "resource_id", "left")
                .withColumns(column_updates)
                .select(lists.columns)
            )
        return lists

    def _waves(self, pages: DataFrame, attempt: int, size: int) -> list[DataFrame]:
        """Split this attempt's pending pages into batches, committed separately to limit work lost on interruption."""
        is_first_run = not self._log.exists()
        if not is_first_run:
            pending_pages = get_failed_pages(self.status(pages)).where(
                F.col("attempts") == attempt - 1
            )
            pages = materialize(pending_pages.select(PAGE_KEY_COLUMNS))
        num_batches = max(math.ceil(pages.count() / size), int(is_first_run))
        return [
            pages.where(
                F.pmod(F.xxhash64(*PAGE_KEY_COLUMNS), F.lit(num_batches)) == batch_index
            )
            for batch_index in range(num_batches)
        ]


def list_starts(
    spark: SparkSession,
    resource_ids: Sequence[str],
    limit: int = DEFAULT_LIMIT,
    offset: int = 0,
) -> DataFrame:
    """Build each resource's start page for ``LandingTable.fetch_lists``."""
    return spark.range(1).select(
        F.explode(F.lit(list(resource_ids))).alias("resource_id"),
        F.lit(offset).cast("bigint").alias("page_offset"),
        F.lit(limit).alias("page_limit"),
    )


def get_failed_pages(status: DataFrame) -> DataFrame:
    """Return the pages in ``status`` that have no successful response, with their attempt counts."""
    return status.where(F.col("fetch_id").isNull()).select(
        *PAGE_KEY_COLUMNS, "attempts"
    )


def find_fetch_gaps(status: DataFrame) -> DataFrame:
    """Return the failed pages and resources of unknown size from ``fetch_lists``, each with a ``reason``."""
    has_total = F.col("list_total").isNotNull()
    failed_pages = get_failed_pages(status.where(has_total)).select(
        *PAGE_KEY_COLUMNS[:2], F.lit("not_fetched").alias("reason")
    )
    lists_without_total = (
        status.where(~has_total)
        .select("resource_id", F.lit("unknown_extent").alias("reason"))
        .distinct()
    )
    return failed_pages.unionByName(lists_without_total, allowMissingColumns=True)


def _get_pagination_bounds(status: DataFrame) -> DataFrame:
    """Return each resource's last non-empty page offset (``last_offset``) and inferred ``end``.

    ``end`` is the end offset of the first partial or empty page, provided no records follow it.
    """
    record_count = F.col("record_count")
    first_partial_end = F.min(
        F.when(record_count < F.col("page_limit"), F.col("page_offset") + record_count)
    )
    last_nonempty_end = F.max(
        F.when(record_count > 0, F.col("page_offset") + record_count)
    )
    return status.groupBy("resource_id").agg(
        F.max(F.when(record_count > 0, F.col("page_offset"))).alias("last_offset"),
        F.when(
            last_nonempty_end.isNull() | (last_nonempty_end <= first_partial_end),
            first_partial_end,
        ).alias("end"),
    )


def _generate_next_pages(start_pages: DataFrame, page_count: Column) -> DataFrame:
    offset = F.col("page_offset") + F.col("page_no") * F.col("page_limit").cast(
        "bigint"
    )
    return repeat_rows(start_pages, page_count, "page_no").withColumn(
        "page_offset", offset
    )


def _validate_responses(responses: DataFrame) -> DataFrame:
    is_success = (F.col("http_status") == 200) & (F.col("outcome") == OUTCOME_OK)
    success_columns = {
        "body": F.col("body"),
        "body_chars": F.length("body"),
        "record_count": F.array_size("records"),
        "total": F.col("total"),
    }
    return decode_envelopes(responses).select(
        "fetch_id",
        *PAGE_KEY_COLUMNS,
        "fetched_at",
        "http_status",
        *[
            F.when(is_success, value).alias(name)
            for name, value in success_columns.items()
        ],
    )
