"""HTML tokenization and element classification."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>]) (?:[^>]*/> | .*?(?:</\1[^>]*>?|\Z))
           | (/?) ([a-z][^\s/>]*) ((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*) (?:>|\Z)
           | [!?/][^>]*(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_STATE_CLASS_PATTERN = re.compile(r"(?:has|is|no|with|tag|category)[-_]")
_SERIAL_NUMBER_PATTERN = re.compile(r"(?<=[-_])\d+|\d{3,}$")
# Captures one word of an identifier. Tokens with letters among digits are treated as auto-generated and ignored.
_NAME_TOKEN_PATTERN = re.compile(r"[^\W_]*\d[^\W\d_][^\W_]*|([A-Z]?[a-z]+|[A-Z]+)")

# Tags grouped by their role in a page.
CONTAINER_TAGS = frozenset("article main section div td center form".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_LAYOUT_TAGS = frozenset("nav header form menu".split())
_EXCLUDED_TAGS = frozenset(
    "aside footer dialog template button select label svg object video audio canvas".split()
)
BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | _LAYOUT_TAGS
    | frozenset(
        "address aside blockquote br caption dd details dialog dl dt fieldset figcaption figure footer hgroup hr legend li "
        "ol p pre summary table th tr ul".split()
    )
)

# Keywords in classes, ids and roles that indicate content, layout or boilerplate.
_CONTENT_PATTERN = re.compile(r"\b(?:article\w*|post|entry|story|\w*content|main)\b")
_LAYOUT_PATTERN = re.compile(
    r"\b(?:\w*nav|navbar|navigation|\w*menu\w*|sidebar\w*|side|aside|rail|\w*header|masthead|topbar|widgets?)\b"
)
_BOILERPLATE_PATTERN = re.compile(
    r"""\b(?: ads? | ad(?:box|slot|unit|sense|sbygoogle) | advert\w* | banner | sponsor\w* | promo\w*
            | comment(?!ar)\w* | reply | replies | respond | responses | discussion | disqus
            | cookie\w* | consent | gdpr | notice | alert | modal | popup | dialog
            | share\w* | sharing | social | newsletter | subscribe | signup | login
            | related\w* | recommended | breadcrumbs? | pagination | pager
            | \w*footer | foot | copyright | contentinfo | complementary )\b""",
    re.VERBOSE,
)


class ElementKind(NamedTuple):
    """An element's classification. ``step`` is its path segment: tag and classes, without serial numbers or states.

    Layout (``is_frame``, e.g. menus or headers) and boilerplate (``is_clutter``, e.g. ads or comments) are dropped
    unless they wrap the article. Hidden or excluded elements (``is_barred``) are always dropped.
    """

    step: str
    is_content: bool = False
    is_frame: bool = False
    is_clutter: bool = False
    is_barred: bool = False
    is_link: bool = False


def iter_tags(html: str) -> Iterator[tuple[str, str, bool, str]]:
    """Yield ``(preceding_text, name, is_end_tag, attributes)`` per tag. Comments, scripts and EOF have empty names."""
    parts = [
        *_MARKUP_PATTERN.split(html.removeprefix("\ufeff")),
        None,
        None,
        None,
        None,
    ]
    for text, _, slash, name, attributes in zip(*[iter(parts)] * 5):
        yield text, (name or "").lower(), bool(slash), attributes


def classify_element(tag: str, attribute_text: str) -> ElementKind:
    if not attribute_text:
        return ElementKind(
            tag,
            tag in ("article", "main"),
            tag in _LAYOUT_TAGS,
            is_barred=tag in _EXCLUDED_TAGS,
        )
    attributes = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attribute_text)
    }
    classes = [
        name
        for name in attributes.get("class", "").split()
        if not _STATE_CLASS_PATTERN.match(name)
    ]
    # Ignore heading ids, which repeat the heading text rather than describe its role in the page.
    ids = [] if tag in HEADING_TAGS else attributes.get("id", "").split()
    selectors = [f".{name}" for name in classes] or [f"#{name}" for name in ids]
    names = " ".join(
        [
            tag,
            *classes,
            *ids,
            attributes.get("role", ""),
            attributes.get("itemprop", ""),
        ]
    )
    tokens = " ".join(_NAME_TOKEN_PATTERN.findall(names)).lower()
    is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    return ElementKind(
        step=tag
        + "".join(
            sorted(
                {_SERIAL_NUMBER_PATTERN.sub("0", selector) for selector in selectors}
            )
        ),
        is_content=bool(_CONTENT_PATTERN.search(tokens)),
        is_frame=tag in _LAYOUT_TAGS
        or (tag not in HEADING_TAGS and bool(_LAYOUT_PATTERN.search(tokens))),
        is_clutter=bool(_BOILERPLATE_PATTERN.search(tokens)),
        is_barred=is_hidden
        or tag in _EXCLUDED_TAGS
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))),
        is_link=tag == "a" and "href" in attributes,
    )
