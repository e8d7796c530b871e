"""Main-text extraction from web pages, using per-host wrapper induction.

Spark groups pages by host, and :mod:`unspent.llm.wrapper` aligns them. Large hosts are
hash-partitioned into cohorts that each induce a wrapper from their own pages, so no task has to
hold an entire large host, and every page is shuffled and parsed once.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unspent.llm.dom import parse
from unspent.llm.tasks import null_to_empty, ship_package
from unspent.llm.wrapper import Wrapper
from unspent.operators.lookup import broadcast_if_small

_HOST_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]*)"


def extract_main_text(
    pages: DataFrame, *, cohort_pages: int = 200, cohort_bytes: int = 8 << 20
) -> DataFrame:
    """Extract each page's main text, one line per block, with boilerplate removed.

    Character references are decoded, and whitespace within a block is collapsed to a single space.
    Null HTML produces empty text, malformed markup is parsed on a best-effort basis, and pages
    without a URL are treated as one host. Each input row produces one output row, including
    duplicates. A single-page host has no repeated template to detect, so extraction relies only on
    the page's markup and text weight.

    Args:
        pages: DataFrame with ``page_id``, ``url`` and ``html`` columns.
        cohort_pages: Maximum average number of pages aligned together in one cohort.
        cohort_bytes: Maximum average HTML size of a cohort, in bytes.

    Returns:
        ``page_id``, ``url`` and ``text``.
    """
    ship_package(pages.sparkSession)
    df = pages.select(
        F.col("page_id").cast("long"),
        "url",
        null_to_empty("html").alias("html"),
        F.xxhash64(
            F.lower(F.regexp_extract(null_to_empty("url"), _HOST_PATTERN, 1))
        ).alias("host"),
    )
    num_cohorts = F.greatest(
        F.count("*") / cohort_pages, F.sum(F.octet_length("html")) / cohort_bytes
    )
    large_hosts = broadcast_if_small(
        df.groupBy("host")
        .agg(F.ceil(num_cohorts).alias("cohorts"))
        .filter("cohorts > 1"),
        most_rows=2_000_000,
    )
    cohort = F.pmod(F.xxhash64("page_id", "url"), F.coalesce("cohorts", F.lit(1)))
    return (
        df.join(large_hosts, "host", "left")
        .select("page_id", "url", "html", "host", cohort.alias("cohort"))
        .groupBy("host", "cohort")
        .applyInArrow(_extract_cohort, "page_id long, url string, text string")
    )


def _extract_cohort(pages: pa.Table) -> pa.Table:
    # Sort so that the wrapper is deterministic across task retries.
    pages = pages.sort_by([("page_id", "ascending"), ("html", "ascending")])
    trees = [parse(page) for page in pages["html"].to_pylist()]
    wrapper = Wrapper(trees)
    texts = pa.array([wrapper.main_text(tree) for tree in trees], pa.string())
    return pages.select(["page_id", "url"]).append_column("text", texts)
