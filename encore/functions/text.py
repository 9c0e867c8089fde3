"""Text helpers used by the matching and reporting jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_title(c) -> Column:
    """Lower-case by Unicode rules, trim surrounding white space and collapse inner runs to one space."""
    return F.lower(F.trim(F.regexp_replace(_col(c), r"\s+", " ")))


def known_user(c="userId") -> Column:
    """True for a real user id: neither NULL nor the empty id of logged-out and guest events."""
    c = _col(c)
    return c.isNotNull() & (c != "")


def platform_of(user_agent="userAgent") -> Column:
    """Client platform read from a browser string; the first rule that applies wins.

    Substrings are case-sensitive; surrounding literal quotes make no difference
    because only containment is tested.
    """
    ua = _col(user_agent)
    return (
        F.when(ua.isNull(), "Unknown")
        .when(ua.contains("iPhone") | ua.contains("iPad"), "iOS")
        .when(ua.contains("Android"), "Android")
        .when(ua.contains("Windows"), "Windows")
        .when(ua.contains("Macintosh"), "Mac")
        .when(ua.contains("Linux"), "Linux")
        .otherwise("Other")
    )
