"""Plain-text extraction from HTML pages."""

import pyarrow as pa
import pyarrow.compute as pc

# Unicode whitespace other than the plain space, for use inside a regex character class.
NON_STANDARD_WHITESPACE = r"\t-\r\x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
TAG_PATTERN = r"<[^>]+>"
SCRIPT_OR_STYLE_PATTERN = r"(?is)<script[^>]*>.*?</script>|<style[^>]*>.*?</style>"

# Matches any run of tags and whitespace except a single plain space, which needs no replacement.
_SEPARATOR_PATTERN = rf"(?: ?(?:{TAG_PATTERN}|[{NON_STANDARD_WHITESPACE}])|  )(?:{TAG_PATTERN}|[ {NON_STANDARD_WHITESPACE}])*"


def strip_html(pages: pa.Array) -> pa.Array:
    """Drop script and style blocks, then collapse each run of tags and whitespace to one space."""
    visible_html = pc.replace_substring_regex(pages, SCRIPT_OR_STYLE_PATTERN, "")
    return pc.utf8_trim(
        pc.replace_substring_regex(visible_html, _SEPARATOR_PATTERN, " "), " "
    )
