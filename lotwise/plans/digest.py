"""Build the daily digest of unsent listings, ordered by ascending price per square metre."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when

from lotwise.functions.messages import (
    BLOCK_SEPARATOR,
    SENDER,
    digest_block,
    render_digest_header,
)
from lotwise.functions.numbers import is_finite
from lotwise.operators.ordering import number_rows
from lotwise.operators.packing import pack_blocks
from lotwise.operators.quantiles import Quantile, median, summarize
from lotwise.plans.history import Sends, exclude_already_sent, with_already_sent
from lotwise.plans.lots import Lots
from lotwise.runtime import materialize
from lotwise.sources.schemas import DIGEST

# Chat services limit messages to 4096 characters; this leaves a margin.
MESSAGE_LIMIT = 4000
BLOCK_INPUTS = (
    "link",
    "title",
    "precio",
    "area_m2",
    "habitaciones",
    "banos",
    "valor_m2",
)


def get_new_listings(listings: DataFrame, sent_links: Sends) -> DataFrame:
    """Return listings with a finite price per square metre not sent in an earlier day's digest."""
    return exclude_already_sent(
        listings.filter(is_finite("valor_m2")), sent_links, DIGEST
    )


def flag_sent(lots: Lots, sent_links: Sends) -> Lots:
    """Select the digest columns and flag listings ``already_sent`` before their run date."""
    digest_rows = lots.rows.select("run_date", *BLOCK_INPUTS)
    return lots.subset(with_already_sent(digest_rows, sent_links, DIGEST))


def materialize_sent_flags(lots: Lots, sent_links: Sends) -> Lots:
    """Materialize :func:`flag_sent` for jobs that would otherwise recompute its large join."""
    return lots.subset(materialize(flag_sent(lots, sent_links).rows))


def filter_unsent(flagged: Lots) -> DataFrame:
    """Apply the :func:`get_new_listings` filter to lots that already have sent flags."""
    return flagged.rows.filter(is_finite("valor_m2") & ~col("already_sent"))


def rank_new_listings(flagged: Lots) -> DataFrame:
    """Rank each day's new listings by price per square metre, adding ``rank_no``."""
    return number_rows(
        *flagged.by_day().settle(filter_unsent(flagged)),
        ["valor_m2", "link"],
        "rank_no",
    )


def blocks(flagged: Lots) -> DataFrame:
    """Render the ``block_text`` of each new listing."""
    ranked = rank_new_listings(flagged)
    return ranked.select(
        "run_date", "link", "rank_no", digest_block().alias("block_text")
    )


def compute_daily_stats(flagged: Lots) -> DataFrame:
    """Count new, skipped and unpriced listings per day, with ``valor_m2`` quantiles for new ones."""
    is_priced = is_finite("valor_m2").eqNullSafe(True)
    already_sent = col("already_sent")
    rows = flagged.rows.select(
        "run_date",
        when(is_priced & ~already_sent, col("valor_m2")).alias("new_m2"),
        (is_priced & already_sent).alias("skipped"),
        (~is_priced).alias("unpriced"),
    )
    return summarize(
        *flagged.by_day().settle(rows),
        n_new=count("new_m2"),
        n_skipped=count_if("skipped"),
        n_unpriced=count_if("unpriced"),
        median_m2=median("new_m2"),
        p25_m2=Quantile("new_m2", 0.25),
    )


def build_messages(
    flagged: Lots, max_length: int = MESSAGE_LIMIT, sender: str = SENDER
) -> DataFrame:
    """Pack each day's digest into numbered messages, with the header as block 0."""
    headers = compute_daily_stats(flagged).select(
        "run_date",
        lit(0).alias("position"),
        render_digest_header(sender).alias("block_text"),
    )
    listing_blocks = blocks(flagged).select("run_date", "rank_no", "block_text")
    packed = pack_blocks(
        *flagged.by_day().settle(headers.union(listing_blocks)),
        max_length,
        BLOCK_SEPARATOR,
    )
    n_listings = col("n_blocks") - (col("message_no") == 1).cast("int")
    return packed.select(
        "run_date", "message_no", n_listings.alias("n_listings"), "message_text"
    )
