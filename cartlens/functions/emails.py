"""Email matching.

Shoppers type their email in any case and sometimes with trailing blanks.
Emails match and group by a canonical form: trailing blanks removed, then
lower case. Nothing else is folded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def canonical_email(col: Column | str) -> Column:
    """Trailing blanks removed, then lower case; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.rtrim(c))
