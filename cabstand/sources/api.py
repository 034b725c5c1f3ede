"""Fetch pages from paginated JSON endpoints that do not report a total page count."""

from __future__ import annotations

import re
import time
from collections.abc import Iterator, Mapping
from urllib.error import HTTPError, URLError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence

from cabstand.operators.paging import FILLED, parse_pages
from cabstand.sources.files import escape_glob
from cabstand.sources.tables import SCHEMAS
from cabstand.workspace import checkpoint

PAGE_PLACEHOLDER = "{page}"

_PAGES_PER_RUN = 8
_MAX_ATTEMPTS = 3
_TIMEOUT_SECONDS = 60
_RETRYABLE_STATUSES = (408, 429, 500, 502, 503, 504)


def fetch_pages(
    feeds: DataFrame,
    archive_dir: str,
    headers: Mapping[str, str] | None = None,
    max_requests: int = 16,
    pause_seconds: float = 1,
) -> DataFrame:
    """Fetch the pages of every feed, write them to the new directory ``archive_dir`` and return them.

    ``feeds`` has a ``feed_id`` and a ``url`` containing ``{page}``. Executors fetch page ranges, with at most
    ``max_requests`` concurrent requests, in rounds that double in size. A feed continues only if all its pages in
    the current round contain records, so a feed of n pages takes about log n rounds and no page is fetched twice.
    """
    spark = feeds.sparkSession
    if (
        invalid_feeds := feeds.filter(
            ~col("url").contains(PAGE_PLACEHOLDER).eqNullSafe(True)
        )
        .select("feed_id")
        .take(3)
    ):
        raise ValueError(
            f"the URL has no {PAGE_PLACEHOLDER} for feeds such as {[row.feed_id for row in invalid_feeds]}"
        )

    # Nested functions are serialized with the task, so executors do not need to import this package.
    def fetch_page(url: str) -> str | None:
        """Return the response body, or None if the page does not exist. Other errors fail the task after any retries."""
        for attempt in range(1, _MAX_ATTEMPTS + 1):
            try:
                with urlopen(
                    Request(url, headers=dict(headers or {})), timeout=_TIMEOUT_SECONDS
                ) as response:
                    return response.read().decode("utf-8", errors="replace")
            except OSError as error:
                status = error.code if isinstance(error, HTTPError) else None
                if (
                    status == 404
                    or isinstance(error, URLError)
                    and isinstance(error.reason, FileNotFoundError)
                ):
                    break
                if attempt == _MAX_ATTEMPTS or status not in (
                    None,
                    *_RETRYABLE_STATUSES,
                ):
                    raise
                time.sleep(pause_seconds * 2**attempt)
        return None

    def fetch_page_ranges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for page_range in (row for batch in batches for row in batch.to_pylist()):
            for page in range(
                page_range["first"], page_range["first"] + _PAGES_PER_RUN
            ):
                body = fetch_page(
                    page_range["url"].replace(PAGE_PLACEHOLDER, str(page))
                )
                if body is not None:
                    yield pa.record_batch(
                        {
                            "feed_id": [page_range["feed_id"]],
                            "page_number": [page],
                            "body": [body],
                        }
                    )
                if body is None or not re.match(r"\s*\[\s*\{", body):
                    break

    reader = spark.read.schema(SCHEMAS["ride_pages"])
    first_page, round_size = 1, _PAGES_PER_RUN
    while True:
        round_dir = f"{archive_dir}/from_page_{first_page}"
        start_pages = sequence(
            lit(first_page), lit(first_page + round_size - 1), lit(_PAGES_PER_RUN)
        )
        page_ranges = feeds.withColumn("first", explode(start_pages)).repartition(
            max_requests, "feed_id", "first"
        )
        page_ranges.mapInArrow(fetch_page_ranges, SCHEMAS["ride_pages"]).write.parquet(
            round_dir
        )
        filled_pages = parse_pages(reader.parquet(escape_glob(round_dir))).filter(
            col("state") == FILLED
        )
        unfinished_feeds = (
            filled_pages.groupBy("feed_id").count().filter(col("count") == round_size)
        )
        feeds = checkpoint(feeds.join(unfinished_feeds, "feed_id", "left_semi"))
        if feeds.isEmpty():
            return reader.parquet(escape_glob(archive_dir), recursiveFileLookup=True)
        first_page = first_page + round_size
        round_size = round_size * 2
