"""Build the byte-level BPE split pattern from the same Unicode tables as ``tiktoken``.

Regex engines use different Unicode versions and disagree on whether thousands of characters are letters
or numbers. The character classes are therefore extracted from ``tiktoken`` as explicit code point ranges.
"""

from __future__ import annotations

import re
import sys
from functools import cache

import numpy as np
import tiktoken

from roomtide.llm.tokens.words import SPLIT_PATTERN

_CHARACTER_CLASSES = r"\p{L}", r"\p{N}", r"\s"


def _build_character_ranges(character_class: str, characters: str) -> str:
    """Return regex ranges, without brackets, for the ``characters`` in a class. Input must be in ascending order."""
    byte_ranks = {bytes([value]): value for value in range(256)}
    matcher = tiktoken.Encoding(
        "sieve", pat_str=character_class, mergeable_ranks=byte_ranks, special_tokens={}
    )
    code_points = np.frombuffer(
        bytes(matcher.encode_ordinary(characters)).decode().encode("utf-32-le"), "<u4"
    )
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)


@cache
def split_pattern(last_code_point: int = sys.maxunicode) -> re.Pattern:
    """Compile the split pattern for code points up to ``last_code_point``. A lower limit matches faster."""
    characters = (
        np.arange(last_code_point + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    ranges = {
        name: _build_character_ranges(name, characters) for name in _CHARACTER_CLASSES
    }
    ranges[r"\S"] = "^" + ranges[r"\s"]
    ranges[r"[^\s\p{L}\p{N}]"] = "^" + "".join(map(ranges.get, _CHARACTER_CLASSES))
    return re.compile(
        re.sub(
            "|".join(map(re.escape, ranges)),
            lambda match: f"[{ranges[match[0]]}]",
            SPLIT_PATTERN,
        )
    )
