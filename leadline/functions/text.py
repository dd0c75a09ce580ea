"""Matching and cleaning free text."""

import re
from collections.abc import Iterable

from leadline.functions.sql import label, literal

_TRIM_PATTERN = r"\A\p{IsWhite_Space}+|(?<!\p{IsWhite_Space})\p{IsWhite_Space}++\z"


def contains_any(text: str, patterns: Iterable[str]) -> str:
    """Whether the text contains any of the patterns, ignoring case but not accents.

    ``%`` in a pattern stands for any run of characters, line breaks included. Null text gives
    null. All patterns are tried by one regular expression, without a lower-cased copy.
    """
    alternatives = [
        ".*".join(map(re.escape, pattern.split("%"))) for pattern in patterns
    ]
    regex = "(?isu)" + "|".join(alternatives) if alternatives else "(?!)"
    return f"({text} RLIKE {literal(regex)})"


def classify(
    text: str, rules: Iterable[tuple[str, Iterable[str]]], otherwise: str | None = None
) -> str:
    """The name of the first ``(name, patterns)`` rule that the text mentions."""
    branches = ((contains_any(text, patterns), name) for name, patterns in rules)
    return label(*branches, otherwise=otherwise)


def match_canonical_spelling(text: str, spellings: Iterable[str]) -> str:
    """The first of the spellings that the text equals but for case, accents and white space."""

    def folded(value: str) -> str:
        return (
            f"collate({remove_matches(value, r'\p{IsWhite_Space}')}, 'UNICODE_CI_AI')"
        )

    return label(
        *((f"{folded(text)} = {folded(literal(known))}", known) for known in spellings)
    )


def remove_matches(text: str, regex: str) -> str:
    """The text without any match of the regular expression."""
    return f"regexp_replace({text}, {literal(regex)}, '')"


def strip(text: str) -> str:
    """The text without Unicode white space at either end; ``trim`` removes only spaces."""
    return remove_matches(text, _TRIM_PATTERN)
