"""Store-name cleaning as one native string expression."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillsight.constants import STORE_ALIASES

# Leading or trailing white space, Unicode-aware: ASCII controls that count as
# white space, NEL, and every Unicode separator (no-break space included).
EDGE_SPACE = r"^[\t\n\x0B\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+$"


def clean_store_name(col: Column | str, aliases: Mapping[str, str] = STORE_ALIASES) -> Column:
    """Strip edge white space and map any casing of an aliased name to its canonical form.

    Other names keep their case, and null stays null.
    """
    c = F.col(col) if isinstance(col, str) else col
    stripped = F.regexp_replace(c, EDGE_SPACE, "")
    out = stripped
    for key, canonical in aliases.items():
        out = F.when(F.lower(stripped) == F.lit(key.lower()), F.lit(canonical)).otherwise(out)
    return out
