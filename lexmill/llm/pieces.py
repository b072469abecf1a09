"""Pre-tokenization: split texts into the pieces that byte-pair encoding processes independently."""

import numpy as np
import pyarrow as pa
import regex

from lexmill.llm.batches import to_python_objects
from lexmill.llm.words import binary_array, concat_bytes

# Matches contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# A character's class is the index of the capture group that matches it.
CHAR_CLASS_PATTERN = r"(\s)|(\p{L})|(\p{N})|(.)"
WHITE_SPACE = 1


def split_pieces(
    texts: pa.Array, pattern: str
) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Return a flat array of all matches of ``pattern``, and each text's offset into that array."""
    if pattern == SPLIT_PATTERN:
        return _split_by_char_class(texts)
    split = regex.compile(pattern).findall
    pieces = []
    offsets = [0]
    for text in to_python_objects(texts):
        pieces += split(text)
        offsets.append(len(pieces))
    return pa.array(pieces, pa.large_binary()), np.array(offsets)


def _split_by_char_class(texts: pa.Array) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Compute ``SPLIT_PATTERN`` matches as buffer offsets, avoiding a Python object per match."""
    data, text_byte_offsets = concat_bytes(texts)
    char_byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    text_offsets = np.searchsorted(char_byte_offsets, text_byte_offsets)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    starts = _piece_starts(code_points, text_offsets)
    return binary_array(data, char_byte_offsets[starts]), np.searchsorted(
        starts, text_offsets
    )


def _piece_starts(code_points: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the code point offset of each piece, followed by the end offset of the last one."""
    char_classes = _classify_code_points(code_points)
    is_boundary = np.zeros(len(code_points) + 1, bool)
    is_boundary[text_offsets] = True
    is_start = is_boundary.copy()
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last character of a whitespace run unless it ends the text. If that character
    # is a plain space, attach it to the next piece.
    is_last_whitespace = (
        (char_classes[:-1] == WHITE_SPACE) & is_start[1:-1] & ~is_boundary[1:-1]
    )
    is_start[:-2] |= is_last_whitespace
    is_start[1:-1] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
    for suffix in CONTRACTIONS:
        positions = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            positions = positions[~is_boundary[positions + offset]]
            positions = positions[code_points[positions + offset] == ord(letter)]
        is_start[positions + 1], is_start[positions + 1 + len(suffix)] = False, True
    return np.flatnonzero(is_start)


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    alphabet = np.union1d(np.arange(128), code_points[code_points >= 128])
    match = regex.compile(CHAR_CLASS_PATTERN).match
    lookup = np.zeros(alphabet[-1] + 1, np.uint8)
    lookup[alphabet] = [
        match(chr(code_point)).lastindex for code_point in alphabet.tolist()
    ]
    return lookup[code_points]
