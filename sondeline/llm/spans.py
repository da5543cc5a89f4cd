"""Utilities for text spans, represented as half-open ``[start, end)`` intervals."""

from collections.abc import Iterable
from typing import AnyStr

Span = tuple[int, int]


def merged(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    result: list[Span] = []
    for start, end in sorted(spans):
        if result and start <= result[-1][1]:
            result[-1] = (result[-1][0], max(result[-1][1], end))
        else:
            result.append((start, end))
    return result


def replaced(text: AnyStr, spans: Iterable[Span], replacement: AnyStr) -> AnyStr:
    """Return ``text`` with each merged span replaced by ``replacement``."""
    bounds = [0, *(offset for span in merged(spans) for offset in span), len(text)]
    return replacement.join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )
