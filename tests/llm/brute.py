"""Plain Python versions of the operators' rules, for small inputs."""

from __future__ import annotations

import re


def plain_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def alnum_words(text):
    lowered = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def by_id(rows):
    return sorted((tuple(r) for r in rows), key=repr)
