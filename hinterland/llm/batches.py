"""How much text goes to a Python worker, and through its hands, at once."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import SparkSession

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
TEXT_BATCH = 4 << 20
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def bound_text_batches(spark: SparkSession) -> None:
    """Let Arrow batches end at ``TEXT_BATCH`` bytes in this session, unless it asks for less.

    By default a batch ends after 10,000 rows or 64 MB or more. The JVM and
    the worker both hold it, and hold its result too, so long texts would
    fill an executor.
    """
    size = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(BATCH_BYTES))
    if size <= 0 or size > TEXT_BATCH:
        spark.conf.set(BATCH_BYTES, str(TEXT_BATCH))


def text_slices(text: bytes, size: int = 1 << 20) -> Iterator[bytes]:
    """``text`` in slices of about ``size`` bytes that end before ASCII white space, so that no word is cut."""
    at = 0
    while at < len(text):
        gap = _SPACE.search(text, at + size)
        end = gap.start() if gap else len(text)
        yield text[at:end]
        at = end
