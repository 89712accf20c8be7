"""SQL expressions that extract the host and visible text of a web page."""

from doorstep.functions.sql import literal

# The HTML elements that start a new line.
_BLOCK_TAGS = (
    "address|article|aside|blockquote|body|br|dd|div|dl|dt|figcaption|figure|footer|form|h[1-6]|"
    "head|header|hr|html|li|main|nav|ol|option|p|pre|section|table|td|th|title|tr|ul"
)
# Common HTML entities. The ampersand comes last to prevent double decoding.
_ENTITIES = {
    "&nbsp;": " ",
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&copy;": "©",
    "&middot;": "·",
    "&amp;": "&",
}
_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]+)"
)
_INVISIBLE_MARKUP_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1\s*>|\z)"
    rf"|(?!/?(?:{_BLOCK_TAGS})\b)[a-z/!?][^<>]*+>)"
)
_TAG_RUN_PATTERN = r"<[A-Za-z/][^<>]*+>\s*+(?:<[A-Za-z/][^<>]*+>\s*+)*+"


def extract_host(url: str) -> str:
    """Return SQL for the lowercase host without user info or port; null if the URL has no host."""
    return f"nullif(lower(regexp_extract({url}, {literal(_HOST_PATTERN)}, 1)), '')"


def extract_visible_text(html: str) -> str:
    """Return SQL that strips tags, scripts, styles and comments, with newlines between blocks."""
    blocks_only = f"regexp_replace({html}, {literal(_INVISIBLE_MARKUP_PATTERN)}, '')"
    return f"btrim(regexp_replace({blocks_only}, {literal(_TAG_RUN_PATTERN)}, '\\n'), '\\n')"


def decode_entities(text: str) -> str:
    """Return SQL that decodes common HTML entities and leaves the others unchanged."""
    for entity, character in _ENTITIES.items():
        text = f"replace({text}, {literal(entity)}, {literal(character)})"
    return text
