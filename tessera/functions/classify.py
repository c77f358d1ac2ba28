"""Label columns: quality tiers, marketing channels and browser classes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quality tiers by mean rating: strictly above 8 is star, above 7 good, above 6 average.
DEFAULT_TIERS: tuple[tuple[float, str], ...] = ((8.0, "star"), (7.0, "good"), (6.0, "average"))


def classify_tier(value: Column, bounds: Sequence[tuple[float, str]] = DEFAULT_TIERS,
                  default: str = "bad") -> Column:
    """The first label whose bound ``value`` strictly exceeds; ``default`` otherwise or for null."""
    expr = None
    for bound, label in bounds:
        cond = value > F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


# The site's own names, as they appear in its host and referrer URLs.
OWN_SITE_NAMES: tuple[str, ...] = ("brightpath", "bpacademy")

# Marketing-channel rules, first match wins. Each entry is (substrings, channel);
# None as the substring list matches a null referrer. Matching is case-sensitive.
DEFAULT_CHANNEL_RULES: tuple[tuple[tuple[str, ...] | None, str], ...] = (
    (("linkedin", "lnkd.in"), "LinkedIn"),
    (None, "Direct"),
    (("instagram",), "Instagram"),
    (("google",), "Google"),
    (("t.co",), "Twitter"),
    (OWN_SITE_NAMES, "On Site"),
)


def referrer_channel(referrer: Column,
                     rules: Sequence[tuple[Sequence[str] | None, str]] = DEFAULT_CHANNEL_RULES,
                     default: str = "Other") -> Column:
    """Classify a referrer by ordered substring rules; unmatched text (also '') is ``default``."""
    expr = None
    for parts, label in rules:
        if parts is None:
            cond = referrer.isNull()
        else:
            cond = None
            for part in parts:
                c = referrer.contains(part)
                cond = c if cond is None else (cond | c)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def browser_class(browser: Column, marker: str = "bot", label: str = "Bot") -> Column:
    """Fold every browser whose lower-cased name contains ``marker`` into ``label``."""
    return F.when(F.lower(browser).contains(marker), F.lit(label)).otherwise(browser)
