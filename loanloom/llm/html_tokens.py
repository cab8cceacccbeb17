"""An HTML tokenizer that runs in linear time, even on malformed markup.

The standard library parser rescans the input at every unterminated tag, so one malformed page can stall a
task for hours. It also fails on numeric character references with thousands of digits.
"""

import re
from collections.abc import Iterator
from html import unescape

START, END, TEXT = "start", "end", "text"

_MARKUP = re.compile(
    r"""
    <(?: (/?) ([A-Za-z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) >?
       | !-- (?: -?> | .*? (?: --!?> | \Z ) )
       | [!?/] [^>]*+ >?
    )
    """,
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_SELF_CLOSING = ("/", " /", "\n/", '"/', "'/")

# End tag patterns for raw text elements, whose content is not parsed as markup.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]", re.IGNORECASE)
    for tag in ("script", "style", "textarea")
}

# Eight significant digits already exceed the maximum code point, so longer references can be truncated.
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def tokens(html: str) -> Iterator[tuple[str, str, str]]:
    """Yield (token type, lowercase tag or decoded text, raw attributes). Only start tags have attributes.

    Comments, declarations, scripts and styles produce no text. As in a browser, any of these or a tag consumes
    the rest of the page if left unterminated.
    """
    position = 0
    while match := _MARKUP.search(html, position):
        if match.start() > position:
            yield TEXT, _decode_entities(html[position : match.start()]), ""
        position, (slash, name, raw_attributes) = match.end(), match.groups()
        if name is None:
            continue
        tag = name.lower()
        if not slash:
            yield START, tag, raw_attributes
        if slash or raw_attributes[-2:] in _SELF_CLOSING:
            yield END, tag, ""
        elif tag in _RAW_TEXT_END_PATTERNS:
            end_match = _RAW_TEXT_END_PATTERNS[tag].search(html, position)
            position = end_match.start() if end_match else len(html)
    yield TEXT, _decode_entities(html[position:]), ""


def parse_attributes(raw_attributes: str) -> dict[str, str]:
    """Parse attributes into a dict keyed by lowercase name. Attributes without a value map to an empty string."""
    return {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(raw_attributes)
    }


def _decode_entities(text: str) -> str:
    return unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", text)) if "&" in text else text
