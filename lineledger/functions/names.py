"""Header cleaning for raw exports (snake_case, collision-free)."""

from __future__ import annotations

import re

_SEPARATORS = re.compile(r"[\s\-/]+")
_NOT_WORD = re.compile(r"[^a-z0-9_]")
_UNDERSCORES = re.compile(r"_+")


def clean_column_name(raw: str) -> str:
    """Trim, lowercase, turn whitespace/'-'/'/' runs into '_', drop other symbols, squeeze '_'."""
    name = raw.strip().lower()
    name = _SEPARATORS.sub("_", name)
    name = _NOT_WORD.sub("", name)
    return _UNDERSCORES.sub("_", name)


def normalize_names(raw_names: list[str]) -> list[str]:
    """Clean every header; a repeat gets '_n' (n = earlier repeats), incremented until unused."""
    seen: dict[str, int] = {}
    used: set[str] = set()
    out: list[str] = []
    for raw in raw_names:
        base = clean_column_name(raw)
        earlier = seen.get(base, 0)
        seen[base] = earlier + 1
        name = base
        if earlier:
            n = earlier
            name = f"{base}_{n}"
            while name in used:
                n += 1
                name = f"{base}_{n}"
        elif name in used:
            n = 1
            name = f"{base}_{n}"
            while name in used:
                n += 1
                name = f"{base}_{n}"
        used.add(name)
        out.append(name)
    return out
