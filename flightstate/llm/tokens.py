"""Vectorized tokenization of text batches into words and symbols, using NumPy arrays."""

from dataclasses import dataclass

import numpy as np

# Character class bit flags, combined per token with bitwise OR. Whitespace has no flags set.
LOWER = 1
UPPER = 2
DIGIT = 4
NOT_HEX = 8
NOT_ASCII = 16
SYMBOL = 32
WORD = SYMBOL - 1
HASH_BASE = 0x01000193
HASH_MIX = np.uint32(0x9E3779B1)


def _classify_char(char: str) -> int:
    if not char.isalnum():
        return 0 if char.isspace() else SYMBOL
    base_class = DIGIT if char.isdigit() else UPPER if char.isupper() else LOWER
    return (
        base_class
        | NOT_HEX * (char not in "0123456789abcdefABCDEF")
        | NOT_ASCII * (not char.isascii())
    )


# Higher code points are clipped to the last entry, so they are classified as symbols.
CHAR_CLASSES = np.array(
    [_classify_char(chr(code_point)) for code_point in range(2**16)], np.uint8
)


@dataclass(frozen=True)
class Tokens:
    """Ordered tokens for a batch of texts. A token is an alphanumeric run or any other single non-whitespace character.

    Positions are code point offsets into the newline-joined texts.
    """

    characters: np.ndarray  # per position: character class flags
    origins: np.ndarray  # per text, plus an end sentinel: start offset
    bounds: np.ndarray  # per text, plus an end sentinel: index of its first token
    text: np.ndarray  # per token: index of its source text
    start: np.ndarray
    end: np.ndarray
    kinds: np.ndarray  # per token: bitwise OR of its character class flags
    hashes: np.ndarray  # per token: 32-bit hash, case-insensitive for Latin letters

    @classmethod
    def of(cls, texts: list[str]) -> "Tokens":
        """Tokenize texts in linear time and memory."""
        code_points = np.frombuffer(
            "\n".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        )
        char_classes = CHAR_CLASSES.take(code_points, mode="clip")
        is_word_char = (char_classes & WORD) > 0
        is_visible = char_classes > 0
        is_boundary = ~(is_word_char[:-1] & is_word_char[1:])
        start = np.flatnonzero(is_boundary & is_visible[1:]) + 1
        end = np.flatnonzero(is_boundary & is_visible[:-1]) + 1
        text_offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
        bounds = np.searchsorted(start, text_offsets)

        # Polynomial hash over all positions, shifted to each token's start using the modular inverse of the base.
        case_folded = (code_points | ((char_classes & UPPER) << 4)) * is_visible
        sums = np.add.reduceat(
            case_folded * _powers(HASH_BASE, len(code_points)), start, dtype=np.uint32
        )
        hashes = (
            sums
            * _powers(pow(HASH_BASE, -1, 2**32), len(code_points))[start]
            * HASH_MIX
        )
        text_indices = np.repeat(np.arange(len(texts)), np.diff(bounds))
        return cls(
            char_classes,
            text_offsets,
            bounds,
            text_indices,
            start,
            end,
            np.bitwise_or.reduceat(char_classes, start),
            hashes,
        )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint32(base), count), dtype=np.uint32)
