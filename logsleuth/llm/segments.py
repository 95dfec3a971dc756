"""Memoised encoding of the space-separated segments of texts.

Natural text repeats its words, so a tokenizer need only see each distinct segment once per
worker; a document's ids are then the joined ids of its segments.  Callers choose split
points that no token can span, which makes the joined result equal to encoding the whole
text.
"""

from __future__ import annotations

from collections.abc import Callable

#: Segments of common length kept per worker before the table starts afresh; an entry takes about 200 bytes.
CACHE_LIMIT, ENTRY_BYTES = 700_000, 200
#: Longer segments hardly recur and are not kept.
LONGEST_KEPT = 100


class SegmentCache(dict):
    """A mapping from segment to encoded value that fills itself and stays within ``limit`` common entries' bytes."""

    def __init__(self, encode: Callable[[str], bytes], limit: int = CACHE_LIMIT):
        super().__init__()
        self.encode = encode
        self.limit = limit * ENTRY_BYTES
        self.size = 0

    def __missing__(self, segment: str) -> bytes:
        value = self.encode(segment)
        if len(segment) <= LONGEST_KEPT:
            self.size += ENTRY_BYTES + 8 * max(0, len(segment) - 8)  # of text and of ids
            if self.size > self.limit:
                self.clear()
                self.size = 0
            self[segment] = value
        return value
