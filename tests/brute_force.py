"""Brute-force reference implementations in plain Python: too slow for real data, easy to verify."""

import re
import unicodedata
from collections.abc import Hashable, Iterable


def connected_components(edges: Iterable[tuple[Hashable, Hashable]]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def is_one_edit_apart(left: str, right: str) -> bool:
    """Return whether the strings differ by exactly one insertion, deletion or substitution."""
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right)) == 1
    shorter, longer = sorted((left, right), key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def normalize_name(name: str) -> str:
    """Lowercase a name and strip accents, periods, apostrophes, extra spaces and a name suffix."""
    decomposed = unicodedata.normalize("NFKD", name)
    unaccented = "".join(
        char for char in decomposed if not unicodedata.combining(char)
    ).lower()
    words = re.sub(r"[.']", "", unaccented).split()
    return " ".join(
        words[:-1] if words[1:] and words[-1] in ("jr", "sr", "ii", "iii") else words
    )
