"""Fast splitting of text into pre-tokens, exact to the installed libraries.

Tokenizer libraries class characters by the Unicode version they were built
with, which differs from Python's for recent scripts.  The character classes
here are therefore read from the library itself, once per process, and
written into an ordinary ``re`` pattern.
"""

from __future__ import annotations

import functools
import re

import tiktoken

_BYTES = {bytes([i]): i for i in range(256)}


def _members(pattern: str, planes: range) -> str:
    """The characters of ``planes`` that the library matches with ``pattern``."""
    chars = "".join(chr(c) for c in planes if not 0xD800 <= c <= 0xDFFF)
    return bytes(tiktoken.Encoding("classes", pat_str=pattern, mergeable_ranks=_BYTES, special_tokens={})
                 .encode_ordinary(chars)).decode("utf-8")


def _ranges(chars: str) -> str:
    runs: list[list[int]] = []
    for c in map(ord, chars):
        if runs and runs[-1][1] == c - 1:
            runs[-1][1] = c
        else:
            runs.append([c, c])
    return "".join(f"{re.escape(chr(a))}-{re.escape(chr(b))}" if b > a else re.escape(chr(a)) for a, b in runs)


@functools.lru_cache(maxsize=None)
def _compiled(pattern: str, wide: bool) -> re.Pattern:
    planes = range(0x110000 if wide else 0x10000)
    for name in (r"\p{L}", r"\p{N}", r"\s"):
        inside = _ranges(_members(name, planes))
        if name == r"\s":
            pattern = pattern.replace(r"\S", f"[^{inside}]").replace(f"[^{name}", f"[^{inside}")
            pattern = pattern.replace(name, f"[{inside}]")
        else:
            pattern = re.sub(r"\[[^\]]*\]", lambda m: m[0].replace(name, inside), pattern)
            pattern = pattern.replace(name, f"[{inside}]")
    return re.compile(pattern)


def splitter(pattern: str):
    """A function from text to the list of its matches of ``pattern``, which
    may use ``\\p{L}``, ``\\p{N}``, ``\\s`` and ``\\S``."""

    def split(text: str) -> list[str]:
        # Characters beyond the first plane make a pattern slower, so only texts with some use it.
        wide = not text.isascii() and len(text.encode("utf-16-le")) != 2 * len(text)
        return _compiled(pattern, wide).findall(text)

    return split
