"""Regex pre-tokenization that splits text at exactly the same boundaries as tiktoken.

Which characters are letters or digits depends on the Unicode version, which may differ between the
``regex`` package and tiktoken. Every code point is therefore classified once with both libraries.
Characters they classify differently are matched using a substitute that they classify the same way.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Mapping

import numpy as np
import regex
import tiktoken

# Captures a class escape and its property name. Negated (uppercase) forms have the same mismatches.
_UNICODE_CLASS = re.compile(r"(\\[dpsw])((?<=p)(?:\{.+?\}|\w))?", re.IGNORECASE)
_FIRST_ASTRAL = 0x10000


class Splitter:
    """Splits text into pattern matches, applying character ``substitutes`` for matching only."""

    def __init__(self, pattern: str, substitutes: Mapping[int, str]):
        self._pattern = regex.compile(pattern)
        self._stand_ins = substitutes
        # A single range for all astral characters keeps this check to a table lookup per character.
        bmp_chars = "".join(chr(code) for code in substitutes if code < _FIRST_ASTRAL)
        astral_range = f"{chr(_FIRST_ASTRAL)}-{chr(sys.maxunicode)}"
        self._doubtful = re.compile(f"[{re.escape(bmp_chars)}{astral_range}]")

    def pieces(self, text: str) -> list[str]:
        """Split text into pre-tokens, in order."""
        if text.isascii() or not self._doubtful.search(text):
            return self._pattern.findall(text, concurrent=False)
        matches = self._pattern.finditer(text.translate(self._stand_ins))
        return [text[match.start() : match.end()] for match in matches]


def find_char_substitutes(pattern: str) -> dict[int, str]:
    """Map code points the libraries classify differently to substitutes with tiktoken's classes."""
    all_chars = all_unicode_characters()
    classes, mismatched = [], set()
    for char_class in {
        escape.lower() + name for escape, name in _UNICODE_CLASS.findall(pattern)
    }:
        classes.append(_matched_by_tiktoken(char_class, all_chars))
        mismatched |= classes[-1].symmetric_difference(
            regex.findall(char_class, all_chars)
        )

    def classify(character: str) -> tuple[bool, ...]:
        return tuple(character in members for members in classes)

    # Use the highest eligible code point, which is unlikely to be a literal in the pattern.
    substitutes = {
        target: next(
            c
            for c in reversed(all_chars)
            if c not in mismatched and classify(c) == target
        )
        for target in set(map(classify, mismatched))
    }
    return {
        ord(character): substitutes[classify(character)] for character in mismatched
    }


def all_unicode_characters() -> str:
    """Return a string of all code points in order, excluding surrogates."""
    return (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )


def _matched_by_tiktoken(pattern: str, text: str) -> set[str]:
    """Return the characters tiktoken matches; an encode/decode round trip drops all others."""
    ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "probe", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return set(encoding.decode(encoding.encode_ordinary(text)))
