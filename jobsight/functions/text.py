"""HTML-to-text as regular-expression column expressions.

The rules: delete each script or style block (tag name in any case, through
the nearest closing tag of the same name, across lines); replace every other
tag span `<...>` with one space; collapse runs of Unicode whitespace to one
space; trim.  Entities such as `&amp;` stay encoded, an unclosed script keeps
its body, and a bare `<` swallows text up to the next `>`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace (what Python's str.isspace accepts), spelled out because
# Java's `\s` is ASCII-only.  The body is reusable inside other classes.
WHITESPACE_CLASS_BODY = r"\t-\r\x1c-\x20\x85\p{Z}"
WHITESPACE = "[" + WHITESPACE_CLASS_BODY + "]"

SCRIPT_OR_STYLE_BLOCK = r"(?isu)<(script|style)[^>]*>.*?</\1>"
TAG_SPAN = r"<[^>]+>"

# Fetched pages whose text is shorter than this cannot replace a snippet.
MIN_PAGE_TEXT_LENGTH = 200


def html_to_text(html: Column) -> Column:
    without_blocks = F.regexp_replace(html, F.lit(SCRIPT_OR_STYLE_BLOCK), F.lit(""))
    without_tags = F.regexp_replace(without_blocks, F.lit(TAG_SPAN), F.lit(" "))
    collapsed = F.regexp_replace(without_tags, F.lit(WHITESPACE + "+"), F.lit(" "))
    return F.trim(collapsed)


def fetch_is_usable(status: Column, html: Column, text: Column, min_length: int = MIN_PAGE_TEXT_LENGTH) -> Column:
    """A fetch is usable when the page loaded (2xx/3xx), has markup and enough text."""
    return (
        (status >= 200)
        & (status < 400)
        & html.isNotNull()
        & (F.char_length(text) >= F.lit(min_length))
    )


def html_to_text_sql(html: str) -> str:
    """The same page text as a DuckDB expression (RE2 has no back-references)."""
    blocks = r"(?is)<script[^>]*>.*?</script>|<style[^>]*>.*?</style>"
    return (
        f"trim(regexp_replace(regexp_replace(regexp_replace({html}, '{blocks}', '', 'g'), "
        f"'{TAG_SPAN}', ' ', 'g'), '{WHITESPACE}+', ' ', 'g'))"
    )
