"""Expressions for extracting scripts and images from rendered HTML."""

from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    conv,
    decode,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substring,
    transform,
    try_element_at,
    unhex,
    when,
)

from reelchatter.functions.columns import collection_literal

# Matches the rest of a start tag after its name. Quoted values may contain ">".
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_COMMENT = r"<!--(?:-?>|.*?(?:--!?>|\z))"
_OTHER_TAG = rf"<[a-z]{_ATTRIBUTES}>?"

_OTHER_ATTRIBUTE = (
    r"""(?!src[\s=/>])[^\s=/>]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+"""
)
_IMG_SRC_PATTERN = (
    rf"(?i)\A<img[\s/]*+(?:{_OTHER_ATTRIBUTE}[\s/]*+)*+"
    r"""src\s*+=\s*+["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)"""
)

# In attributes, an entity name followed by "=" instead of ";" is not decoded, as in "?a&copy=1".
_ENTITY_OR_TEXT_PATTERN = (
    r"&#[0-9]++;?|&#[xX][0-9a-fA-F]++;?|&[A-Za-z0-9]++[;=]?|&|[^&]++"
)
_NAMED_REFERENCES = {f"&{name}": text for name, text in html5.items()}
# Browsers decode numeric references 128 to 159 as Windows-1252.
_CP1252_CHARACTERS = "".join(
    bytes([code]).decode("cp1252", "ignore") or chr(code) for code in range(0x80, 0xA0)
)


def _start_tag_pattern(tag: str) -> str:
    return rf"<{tag}(?=[\s/>]){_ATTRIBUTES}>"


def _raw_text_element_pattern(tag: str) -> str:
    return rf"{_start_tag_pattern(tag)}.*?(?=</{tag}[\s/>]|\z)"


def extract_scripts_and_images(html: Column) -> Column:
    """Extract script elements (start tag and body) and image tags in document order.

    The same regex pass consumes comments, style sheets and all other tags, so markup inside
    them is not mistaken for an element.
    """
    target_pattern = (
        f"{_raw_text_element_pattern('script')}|{_start_tag_pattern('img')}"
    )
    pattern = f"(?is){_COMMENT}|({target_pattern})|{_raw_text_element_pattern('style')}|{_OTHER_TAG}"
    matches = regexp_extract_all(coalesce(html, lit("")), lit(pattern), 1)
    return array_remove(matches, "")


def scripts(elements: Column) -> Column:
    """Filter the output of ``extract_scripts_and_images`` to script elements."""
    return F.filter(elements, lambda element: element.rlike(r"(?i)\A<script"))


def extract_script_body(script: Column) -> Column:
    """Return the body of a script element without decoding entities."""
    return regexp_replace(script, rf"(?i)\A{_start_tag_pattern('script')}", "")


def extract_image_sources(elements: Column) -> Column:
    """Return decoded, non-empty image ``src`` values from ``extract_scripts_and_images`` output."""
    sources = transform(
        elements, lambda element: regexp_extract(element, _IMG_SRC_PATTERN, 1)
    )
    return transform(array_remove(sources, ""), decode_entities)


def decode_entities(text: Column) -> Column:
    """Decode each character reference in an attribute value exactly once, following HTML5 rules."""
    pieces = regexp_extract_all(text, lit(_ENTITY_OR_TEXT_PATTERN), 0)
    decoded = array_join(transform(pieces, _decode_entity), "")
    return when(text.contains("&"), decoded).otherwise(text)


def _decode_entity(piece: Column) -> Column:
    decoded_named = try_element_at(
        collection_literal(_NAMED_REFERENCES, "map<string,string>"), piece
    )
    hex_digits = regexp_extract(piece, r"(?i)\A&#x0*+([0-9a-f]{1,6});?\z", 1)
    code_point = coalesce(
        regexp_extract(piece, r"\A&#([0-9]+)", 1).try_cast("int"),
        conv(hex_digits, 16, 10).try_cast("int"),
    )
    is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    decoded_numeric = (
        when(
            code_point.between(0x80, 0x9F),
            substring(lit(_CP1252_CHARACTERS), code_point - 0x7F, 1),
        )
        .when(is_valid, decode(unhex(lpad(F.hex(code_point), 8, "0")), "UTF-32"))
        .otherwise("\ufffd")
    )
    return (
        when(piece.startswith("&#"), decoded_numeric)
        .when(piece.startswith("&"), coalesce(decoded_named, piece))
        .otherwise(piece)
    )
