"""String expressions for group names, slugs, log keys and HTML escaping."""

from __future__ import annotations

import functools
import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# A two-letter state code in parentheses, appended to group names during data entry.
STATE_CODE = r"\([A-Za-z]{2}\)"

# HTML special characters and their entities. The ampersand must come first to avoid double escaping.
_HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#x27;"}

# ASCII whitespace for a regex character class, plus the four separator controls that Unicode treats as whitespace.
_SPACE = r"\s\x1c-\x1f"

# No character beyond the first two Unicode planes decomposes into ASCII.
_NON_ASCII_CODES = range(0x80, 0x20000)


def clean_group_name(name: Column | str) -> Column:
    """Replace slashes and apostrophes with spaces and remove state codes. Whitespace is not trimmed."""
    return F.regexp_replace(F.translate(name, "/'", "  "), STATE_CODE, "")


def ascii_upper(text: Column | str) -> Column:
    """Convert ASCII letters to uppercase, leaving other characters unchanged."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def ascii_lower(text: Column | str) -> Column:
    """Convert ASCII letters to lowercase, leaving other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


@functools.cache
def _build_ascii_fold_map() -> dict[str, str]:
    """Map each non-ASCII character to the ASCII part of its NFKD decomposition, if it has one."""
    replacements = (
        (
            character,
            unicodedata.normalize("NFKD", character).encode("ascii", "ignore").decode(),
        )
        for character in map(chr, _NON_ASCII_CODES)
        if unicodedata.decomposition(character)
    )
    return {
        character: replacement for character, replacement in replacements if replacement
    }


def fold_to_ascii(text: Column) -> Column:
    """Apply NFKD normalization and drop non-ASCII characters, which strips accents.

    Spark has no Unicode normalization function. Normalization never reorders ASCII characters, so
    a per-character lookup gives the same result and runs entirely in the JVM.
    """
    source_chars = F.lit("".join(_build_ascii_fold_map()))
    replacements = F.split(
        F.lit("\n".join(["", *_build_ascii_fold_map().values()])), "\n"
    )

    def fold_token(token: Column) -> Column:
        return F.when(_is_ascii(token), token).otherwise(
            F.get(replacements, F.instr(source_chars, token))
        )

    tokens = F.regexp_extract_all(text, F.lit(r"\p{ASCII}+|\P{ASCII}"), 0)
    return F.when(_is_ascii(text), text).otherwise(
        F.array_join(F.transform(tokens, fold_token), "")
    )


def _is_ascii(text: Column) -> Column:
    return F.length(text) == F.octet_length(text)


def slugify(title: Column) -> Column:
    """Convert a title to lowercase ASCII words joined by hyphens. The result may be empty."""
    sanitized = F.regexp_replace(fold_to_ascii(title), rf"[^\w{_SPACE}-]", "")
    trimmed = F.trim(F.regexp_replace(sanitized, f"[{_SPACE}]", " "))
    return F.regexp_replace(ascii_lower(trimmed), "[ -]+", "-")


def abbreviate_numbers(
    numbers: Column | str, head_size: int = 3, tail_size: int = 1
) -> Column:
    """Join an array's non-null elements, omitting the middle of a long array: ``a, b, c,..., z``."""
    non_null = F.array_compact(numbers)
    head = F.array_join(F.slice(non_null, 1, head_size), ", ")
    tail = F.array_join(
        F.slice(non_null, F.size(non_null) - tail_size + 1, tail_size), ", "
    )
    abbreviated = F.concat(head, F.lit(",..., "), tail)
    return F.when(F.size(non_null) > head_size + tail_size, abbreviated).otherwise(
        F.array_join(non_null, ", ")
    )


def normalize_group_number(number: Column | str) -> Column:
    """Trim a group number and zero-pad it to ten digits, returning null unless it consists of 1 to 10 digits."""
    digits = F.trim(number)
    return F.when(digits.rlike(r"\A[0-9]{1,10}\z"), F.lpad(digits, 10, "0"))


def escape_html(text: Column | str) -> Column:
    """Escape HTML special characters. Null becomes an empty string."""
    escaped = F.coalesce(text, F.lit(""))
    for character, entity in _HTML_ENTITIES.items():
        escaped = F.replace(escaped, F.lit(character), F.lit(entity))
    return escaped
