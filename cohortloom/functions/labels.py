"""Column expressions for normalizing keys and deriving labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortloom.settings import (
    AFFILIATE,
    AFFILIATE_FLAG,
    SUCCESS_STATUS,
    UNKNOWN,
    WEBMASTER,
)

# Characters trimmed when checking for a blank source: space, tab, LF, CR, NUL and vertical tab.
BLANK_CHARACTERS = " \t\n\r\0\x0b"


def normalize_key(key: Column | str) -> Column:
    """Lowercase a product or source for use as a grouping or join key. Whitespace is not trimmed."""
    return F.lower(key)


def is_success(status_col: str = "status") -> Column:
    """Return whether a charge attempt succeeded; false for a null or unknown status."""
    return F.col(status_col).eqNullSafe(SUCCESS_STATUS)


def classify_channel(affiliate_col: str = "affiliate") -> Column:
    """Return a deal's channel: affiliate if flagged, otherwise webmaster (including null flags)."""
    return F.when(F.col(affiliate_col) == AFFILIATE_FLAG, AFFILIATE).otherwise(
        WEBMASTER
    )


def aggregate_channel(channel_col: str = "A_W") -> Column:
    """Aggregate a group to one channel: affiliate if any row is an affiliate, else webmaster."""
    return F.when(F.bool_or(F.col(channel_col) == AFFILIATE), AFFILIATE).otherwise(
        WEBMASTER
    )


def default_blank_source(source_col: str = "source") -> Column:
    """Replace an empty or whitespace-only source with 'unknown' for display."""
    is_blank = F.btrim(source_col, F.lit(BLANK_CHARACTERS)) == ""
    return F.when(is_blank, UNKNOWN).otherwise(F.col(source_col))
