"""Tokenize HTML into tags and text. Any input, however malformed, is processed in linear time without raising."""

import re
from collections.abc import Iterator, Sequence
from html import unescape

# Capture groups: the name of a skipped element, the slash of an end tag, the tag name, and its attributes.
# Every alternative can also terminate at the end of the input, which avoids backtracking after a long scan.
MARKUP_PATTERN = r"""(?aisx)<(?:!--(?:-?>|.*?(?:--!?>|\Z))
    |({skipped})(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>?|\Z)
    |(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
    |[!?/][^>]*>?)"""
# Truncate to eight digits, already beyond the Unicode range: Python's `int` rejects thousands of digits.
NUMERIC_ENTITY_PATTERN = re.compile("&#0*([0-9]{1,8})[0-9]*")


def tokenize_html(
    html: str, skip_tags: Sequence[str] = ("script", "style")
) -> Iterator[tuple[str, bool, str, str]]:
    """Yield each tag's lowercase name, whether it is an end tag, its attributes, and the decoded text after it.

    The name is empty at the start of the document and for comments, declarations and elements in `skip_tags`.
    """
    parts = [None] * 4 + re.split(
        MARKUP_PATTERN.format(skipped="|".join(skip_tags)), html
    )
    for _, slash, name, attributes, text in zip(*[iter(parts)] * 5):
        decoded = (
            unescape(NUMERIC_ENTITY_PATTERN.sub(r"&#\1", text)) if "&" in text else text
        )
        yield (name or "").lower(), bool(slash), attributes or "", decoded
