"""Naming of output folders derived from data values."""

from __future__ import annotations

# Characters that cannot appear inside one path component on the file
# systems Spark writes to, plus '%' so that the escaping can be reversed.
_UNSAFE = set('/\\:%*?"<>|') | {chr(c) for c in range(32)} | {chr(127)}


def path_component(value: str | None) -> str:
    """Escape a value for use as one folder name, '%XX' for unsafe bytes.

    Spaces, accents and apostrophes are kept, so names stay readable."""
    if value is None:
        return "%00NULL"
    if value in ("", ".", ".."):
        return "%2E" * max(len(value), 1) if value else "%00EMPTY"
    out = []
    for ch in value:
        if ch in _UNSAFE:
            out.append("".join(f"%{b:02X}" for b in ch.encode("utf-8")))
        else:
            out.append(ch)
    return "".join(out)
