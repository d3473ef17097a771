"""Text clean-up that matches what the ledger exports need.

Names, states and currencies arrive padded with spaces, tabs or no-break
spaces.  Spark's ``trim`` removes only the ASCII space, so stripping uses
``btrim`` with the full white-space set instead.  Case and accents are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every code point that Python's str.isspace() accepts (29 characters, the set
# that str.strip() removes by default), built from that rule rather than listed.
WHITESPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())


def _as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_ws(col: Column | str) -> Column:
    """Text with leading and trailing Unicode white space removed; null stays null.

    Text that begins and ends with a visible ASCII character is returned as it is:
    two comparisons cost far less than a search of the white-space set.
    """
    text = _as_column(col).cast("string")
    last = F.substring(text, -1, 1)
    clean = (text >= "!") & (text < "\x7f") & (last >= "!") & (last < "\x7f")
    return F.when(clean, text).otherwise(F.btrim(text, F.lit(WHITESPACE)))
