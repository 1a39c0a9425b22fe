"""Referrer URL handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Domain rule of the referrer dimension: the text after the first http:// or
# https:// up to the next slash.  Case, port, user info and any query that no
# slash precedes are kept; no match gives ''.
REFERRER_DOMAIN_PATTERN = r"https?://([^/]+)"


def referrer_domain(url: Column) -> Column:
    return F.regexp_extract(url, REFERRER_DOMAIN_PATTERN, 1)
