"""Cutting text where a byte-level BPE tokenizer always cuts it.

The usual split patterns start a new match at every single blank between two
characters that are not white space. Text cut there can be encoded piece by
piece, and pieces that recur, mostly words, are encoded once per process.
"""

from __future__ import annotations

import re
from collections.abc import Callable

_CUT = re.compile(r" (?<=\S )(?=\S)")
# White space on either side of a blank.
_WIDE = re.compile(r" (?:\s|(?<=\s )|$)|^ ")
MAX_PIECES = 300_000
LONGEST = 64


class Remembered(dict):
    """Results of ``encode`` by text; what was used lately stays.

    A full memory becomes the older one, from which texts still in use are taken
    over. That bounds it to twice ``most`` texts and changes no result.
    """

    def __init__(self, encode: Callable[[str], bytes], most: int = MAX_PIECES):
        super().__init__()
        self.encode, self.most = encode, most
        self.older: dict[str, bytes] = {}

    def __missing__(self, text: str) -> bytes:
        found = self.older.get(text)
        if found is None:
            found = self.encode(text)
        if len(text) < LONGEST:
            if len(self) >= self.most:
                self.older = dict(self)
                self.clear()
            self[text] = found
        return found


class PieceCache(Remembered):
    """Token ids, as little-endian unsigned 32-bit integers, by piece.

    ``encode`` gets a piece with its leading blank.
    """

    def __init__(self, encode: Callable[[str], bytes], most: int = MAX_PIECES):
        super().__init__(lambda piece: encode(" " + piece), most)
        self.encode_start = encode

    def text(self, text: str | None) -> bytes:
        """Ids of a whole text; null and empty texts have none."""
        if not text:
            return b""
        # Nearly all texts are cut at every blank, for which there is a faster way.
        first, *rest = _CUT.split(text) if _WIDE.search(text) else text.split(" ")
        return self.encode_start(first) + b"".join(map(self.__getitem__, rest))
