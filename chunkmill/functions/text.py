"""Text functions: whitespace normalization, cell validation, lookup keys, search terms and HTML text extraction.

All of them use Spark's built-in string functions, so the text never leaves the JVM. The regexes use
possessive quantifiers, which keeps matching linear and avoids stack overflows on long pages.
"""

from __future__ import annotations

import html
import json
import string
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 whitespace characters: Unicode White_Space plus the separators U+001C to U+001F.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
NON_SPACE = r"[^\p{IsWhite_Space}\x1c-\x1f]"


def strip(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITESPACE))


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of whitespace with a single space and trim the result."""
    # Most runs are already a single space; not matching those avoids most of the copying.
    return F.trim(F.regexp_replace(text, f"{SPACE}(?:{SPACE}++|(?<! ))", " "))


def normalize_plain_text(text: Column) -> Column:
    """Normalize line endings to LF and strip leading and trailing whitespace."""
    line_feed = F.lit("\n")
    return strip(
        F.replace(F.replace(text, F.lit("\r\n"), line_feed), F.lit("\r"), line_feed)
    )


def is_valid(cell: Column) -> Column:
    """Return false for null, blank text and case-insensitive 'nan', which exports use for missing values."""
    return cell.isNotNull() & ~cell.rlike(rf"\A{SPACE}*+(?i:nan)?+{SPACE}*+\z")


def valid_or_null(cell: Column) -> Column:
    """Return the cell unchanged if it is valid, otherwise null."""
    return F.when(is_valid(cell), cell)


def name_key(name: Column) -> Column:
    """Build a company lookup key that ignores case and surrounding whitespace."""
    return F.upper(strip(name))


def extract_terms(text: Column) -> Column:
    """Tokenize text into lowercase alphanumeric search terms. Null yields an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), 0
    )


_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|(?!["'])))*+"""
_MARKUP = "|".join(
    [
        # A script or style element and its body, which extends to the end of the page if unclosed.
        *(
            rf"(?i:{tag}(?=[\s/>]){_ATTRIBUTES}(?<!/)>(?:[^<]++|<(?!/{tag}[\s/>]))*+(?:<{_ATTRIBUTES}>|.*+))"
            for tag in ("script", "style")
        ),
        rf"/?[A-Za-z]{_ATTRIBUTES}>",  # a start or end tag
        r"!--(?:-?>|(?:[^-]++|-(?!-!?>))*+--!?>)",  # a comment
        r"(?:/(?![A-Za-z])|\?|!(?!--|\[CDATA\[))[^>]*+>",  # a nameless end tag, processing instruction or declaration
    ]
)
# Skip any markup, then capture a CDATA section, unterminated markup, or the text up to the next '<'.
_NEXT_TEXT_SEGMENT = (
    rf"(?s)\G(?:<(?:{_MARKUP}))*+(<!\[CDATA\[.*?\]\]>|<[A-Za-z/!?].*|<?[^<]*)"
)
_REFERENCE_OR_TEXT = r"[^&]+|&#[0-9]+;?|&#[xX]\p{XDigit}+;?|&\p{Alnum}*;?"

# Spark map lookups are linear scans, so bucket the named references by first letter.
_NAMED_REFERENCES = json.dumps(
    {
        letter: {
            f"&{name}": text for name, text in html5.items() if name.startswith(letter)
        }
        for letter in string.ascii_letters
    }
)
# Legacy named references that are recognized without a semicolon, longest first.
_LEGACY_REFERENCES = {
    f"&{name}": html5[name]
    for name in sorted(html5, key=len, reverse=True)
    if ";" not in name
}
# HTML decodes numeric references 128 to 159 as Windows-1252 characters.
_WINDOWS_1252_CHARACTERS = "".join(
    html.unescape(f"&#{codepoint};") for codepoint in range(128, 160)
)


def visible_text(page: Column) -> Column:
    """Extract the visible text of an HTML page or fragment as a single line.

    Tags, comments, declarations, scripts and styles are removed without inserting a separator. Character
    references are decoded once and never reparsed as markup. Malformed markup is kept as text and never raises.
    """

    def decode_segment(segment: Column) -> Column:
        parts = F.regexp_extract_all(segment, F.lit(_REFERENCE_OR_TEXT), 0)
        is_cdata = segment.startswith("<![CDATA[") & segment.endswith("]]>")
        return (
            F.when(is_cdata, F.regexp_extract(segment, r"(?s)CDATA\[(.*)\]\]>", 1))
            .when(
                segment.contains("&"),
                F.array_join(F.transform(parts, _decode_reference), ""),
            )
            .otherwise(segment)
        )

    segments = F.regexp_extract_all(page, F.lit(_NEXT_TEXT_SEGMENT), 1)
    return collapse_whitespace(F.array_join(F.transform(segments, decode_segment), ""))


def _decode_reference(part: Column) -> Column:
    """Decode an HTML5 character reference. Any other text is returned unchanged."""
    hex_digits = F.regexp_extract(part, r"(?i)x0*(\p{XDigit}{1,6});?\z", 1)
    codepoint = F.coalesce(
        F.btrim(part, F.lit("&#;")).try_cast("int"),
        F.conv(hex_digits, 16, 10).cast("int"),
    )
    as_utf32 = F.unhex(F.format_string("0000FEFF%08X", codepoint))
    numeric_text = (
        F.when(
            codepoint.between(128, 159),
            F.substring(F.lit(_WINDOWS_1252_CHARACTERS), codepoint - 127, 1),
        )
        .when(
            codepoint.between(1, 0xD7FF) | codepoint.between(0xE000, 0x10FFFF),
            F.decode(as_utf32, "UTF-32"),
        )
        .otherwise("\N{REPLACEMENT CHARACTER}")
    )

    # Catalyst folds these two JSON literals into constant maps before the job starts.
    named_refs = F.from_json(F.lit(_NAMED_REFERENCES), "map<string,map<string,string>>")
    legacy_refs = F.from_json(
        F.lit(json.dumps(_LEGACY_REFERENCES)), "map<string,string>"
    )
    legacy_name = F.regexp_extract(part, "|".join(_LEGACY_REFERENCES), 0)
    named_text = F.coalesce(
        F.try_element_at(F.try_element_at(named_refs, F.substring(part, 2, 1)), part),
        F.replace(part, legacy_name, F.try_element_at(legacy_refs, legacy_name)),
        part,
    )
    return (
        F.when(part.startswith("&#"), numeric_text)
        .when(part.startswith("&"), named_text)
        .otherwise(part)
    )
