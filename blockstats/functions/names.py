"""Header cleaning for the wide census tables.

These work on column *names* (schema metadata), not on rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

_NOT_ALNUM = re.compile(r"[^a-z0-9]+")


def clean_name(header: str) -> str:
    """Lower-case; each run of characters other than a-z and 0-9 becomes ``_``; edges trimmed;
    a leading digit gets an ``x`` prefix."""
    name = _NOT_ALNUM.sub("_", header.lower()).strip("_")
    if name[:1].isdigit():
        name = "x" + name
    return name


def clean_names(headers: Iterable[str]) -> list[str]:
    """Cleans a table's headers and makes them unique: a repeat gets ``_2``, then ``_3``."""
    seen: dict[str, int] = {}
    out = []
    for header in headers:
        base = clean_name(header)
        name = base
        if base in seen:
            seen[base] += 1
            name = f"{base}_{seen[base]}"
            while name in seen:
                seen[base] += 1
                name = f"{base}_{seen[base]}"
        seen.setdefault(name, 1)
        out.append(name)
    return out


def strip_first_suffix(name: str, suffix: str) -> str:
    """In a name that ends in ``suffix``, removes the *first* occurrence of ``suffix``."""
    if name.endswith(suffix):
        i = name.find(suffix)
        return name[:i] + name[i + len(suffix):]
    return name


# Panel prefixes of the two wide tables: industries become services_*, floor uses m2_*.
PANEL_PREFIX = {"establishments": "services_", "floor_space": "m2_"}
# Industry names ending in this lose it (other_services gives services_other).
SERVICES_SUFFIX = "_services"


def panel_name(table: str, name: str) -> str:
    """The panel column a cleaned wide-table name becomes."""
    if table == "establishments":
        return PANEL_PREFIX[table] + strip_first_suffix(name, SERVICES_SUFFIX)
    return PANEL_PREFIX[table] + name
