"""Text expressions: spelling-insensitive keys, percentage labels, spend bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def normalized(col: Column | str) -> Column:
    """Lower case with trailing spaces removed.

    Lookup text arrives in several spellings of one value (``Payment``,
    ``payment``, ``PAYMENT``, ``Payment ``); comparing and grouping on this form
    treats them as one value.  Leading spaces and inner text are kept.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.rtrim(c))


def percent_label(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a percentage string with two decimals rounded half up, e.g. ``12.34%``.

    The value is computed in integer basis points, so no binary rounding error
    can turn 14.375 into 14.37.  NULL when ``den`` is 0 or either side is NULL.
    Both sides are counts (never negative).
    """
    n = (F.col(num) if isinstance(num, str) else num).cast("long")
    d = (F.col(den) if isinstance(den, str) else den).cast("long")
    # basis points rounded half up: floor((20000 n + d) / (2 d)); the division
    # is exact because the dividend is first reduced to a multiple of 2 d
    a = n * 20000 + d
    b = F.when(d != 0, d * 2)
    bp = ((a - F.pmod(a, b)).cast("decimal(38,0)") / b.cast("decimal(38,0)")).cast("long")
    digits = F.format_string("%03d", bp)
    return F.when(bp.isNotNull(), F.concat(F.regexp_replace(digits, r"(\d\d)$", ".$1"), F.lit("%")))


# Bands of one million, lowest first: '0-01M', '01M-02M', ..., '09M-10M', 'more > 10M'.
BAND_WIDTH = 1_000_000
SPEND_BAND_LABELS = ["0-01M", *(f"{k:02d}M-{k + 1:02d}M" for k in range(1, 10)), "more > 10M"]


def _labels() -> Column:
    return F.array(*[F.lit(x) for x in SPEND_BAND_LABELS])


def spend_band(total: Column | str) -> Column:
    """Label of the half-open band of one million that holds ``total``.

    Totals below one million (zero and negatives included) take the first label,
    totals of ten million or more the open top label, and NULL stays NULL.  Band
    edges belong to the higher band.
    """
    t = F.col(total) if isinstance(total, str) else total
    top = len(SPEND_BAND_LABELS) - 1
    index = F.greatest(F.lit(0), F.least(F.lit(top), F.floor(t / BAND_WIDTH))).cast("int")
    return F.when(t.isNotNull(), F.element_at(_labels(), index + 1))


def spend_band_order(band: Column | str) -> Column:
    """Sort position of a band label: 0 for the first band, upward; NULL for NULL."""
    return F.array_position(_labels(), F.col(band) if isinstance(band, str) else band) - 1
