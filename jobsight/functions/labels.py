"""Display labels for roles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobsight.functions.text import WHITESPACE

# Words a role name loses in its display label, matched in any case anywhere.
ROLE_NOISE_WORDS = r"(?iu)entry level|junior"


def role_label(role: Column) -> Column:
    """'entry level data analyst' -> 'Data Analyst'.

    Remove the noise words, trim white space at both ends, then title-case:
    within each run of letters the first is upper case and the rest lower.
    """
    stripped = F.regexp_replace(role, F.lit(ROLE_NOISE_WORDS), F.lit(""))
    trimmed = F.regexp_replace(stripped, F.lit(f"^{WHITESPACE}+|{WHITESPACE}+$"), F.lit(""))
    pieces = F.regexp_extract_all(F.lower(trimmed), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    capitalised = F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30)))
    return F.when(role.isNotNull(), F.array_join(capitalised, ""))
