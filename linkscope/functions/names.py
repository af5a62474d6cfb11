"""Column name normalization for keys found in the data.

A key can be any string, but column names are case-insensitive and many tools reject dots or spaces in them.
Each column therefore gets a normalized name and keeps its original key in its metadata, which Parquet preserves.
"""

import re
from collections.abc import Iterable
from itertools import chain, count

# Column metadata entry that holds the original key.
KEY = "key"

_MAX_NAME_LENGTH = 100


class TooManyColumns(ValueError):
    """Raised when the data would exceed the limit on columns per table or tables per output."""


def normalize_column_names(
    keys: Iterable[str], taken: Iterable[str] = ()
) -> dict[str, str]:
    """Map each key to a snake_case name, adding a numeric suffix if it is in ``taken`` or already assigned."""
    names, taken = {}, set(taken)
    for key in sorted(keys):
        words = re.findall("[A-Z]*[a-z0-9]+|[A-Z]+", key)
        stem = "_".join(words).lower()[-_MAX_NAME_LENGTH:].lstrip("_") or "unnamed"
        candidates = chain([stem], (f"{stem}_{suffix}" for suffix in count(2)))
        names[key] = next(name for name in candidates if name not in taken)
        taken.add(names[key])
    return names
