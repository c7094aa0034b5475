r"""Pre-tokenization: split texts into the pre-tokens that byte-level BPE encodes independently.

This is a vectorized implementation of the standard split pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Letters and numbers are classified with Arrow's Unicode tables, which are at version 16 like tiktoken's. The ``regex``
package uses a later version and would split differently around newer characters.
"""

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coterie.llm.arrays import (
    RaggedArray,
    class_table,
    code_points,
    slice_by_bytes,
    utf8_bytes,
)
from coterie.llm.frames import SLICE_BYTES

BLANK, OTHER, LETTER, NUMBER = range(4)
CONTRACTIONS = "s", "t", "re", "ve", "m", "ll", "d"


def split_pretokens(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return a flat array of all pre-tokens in order, and each text's offset into it."""
    text_bytes = utf8_bytes(texts)
    starts = np.concatenate(
        [
            text_bytes.offsets[chunk.start] + _pretoken_starts(texts[chunk])
            for chunk in slice_by_bytes(texts, SLICE_BYTES)
        ]
    )
    return RaggedArray(
        text_bytes.values, np.append(starts, len(text_bytes.values))
    ).to_binary(), np.searchsorted(starts, text_bytes.offsets)


@cache
def _char_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class."""
    classes = class_table(r"\p{White_Space}").copy()
    codepoints = np.r_[:0xD800, 0xE000 : len(classes)].astype("<u4")
    encoded = np.frombuffer(codepoints.tobytes().decode("utf-32-le").encode(), np.uint8)
    starts = np.flatnonzero(np.append(encoded & 0xC0 != 0x80, True))
    characters = RaggedArray(encoded, starts).to_binary().cast(pa.string())
    (
        classes[codepoints[pc.utf8_is_alpha(characters)]],
        classes[codepoints[pc.utf8_is_numeric(characters)]],
    ) = (LETTER, NUMBER)
    return classes


def _pretoken_starts(texts: pa.Array) -> np.ndarray:
    """Return the byte offsets at which pre-tokens start."""
    codepoints = code_points(texts)
    characters = codepoints.values
    classes = _char_class_table().take(codepoints.values)
    is_start = np.append(codepoints.changes(classes), True)
    same_text = np.ones(len(is_start), bool)
    same_text[codepoints.offsets] = False

    # The last character of a whitespace run is its own pre-token, or starts the next one if it is a plain space.
    whitespace_ends = np.flatnonzero(
        (classes[:-1] == BLANK) & (classes[1:] != BLANK) & same_text[1:-1]
    )
    is_start[whitespace_ends] = True
    is_start[whitespace_ends + 1] = characters[whitespace_ends] != ord(" ")

    apostrophes = np.flatnonzero((characters == ord("'")) & is_start[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[same_text[matches + offset]]
            matches = matches[characters[matches + offset] == ord(letter)]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True

    return np.flatnonzero(utf8_bytes(texts).values & 0xC0 != 0x80).take(
        np.flatnonzero(is_start[:-1])
    )
