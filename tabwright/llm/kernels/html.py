"""Parse a web page into text blocks and a tree of scored containers for main content extraction."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from html import unescape

from tabwright.llm.kernels.markup import (
    BLOCK_TAGS,
    CONTAINER_TAGS,
    HEADING_TAGS,
    VOID_TAGS,
    ElementKind,
    classify_element,
    iter_tags,
)

# Open elements that each start tag implicitly closes. Paragraphs are omitted because every block tag closes them.
_CELLS, _TERMS = {"td", "th"}, {"dt", "dd"}
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": _TERMS,
    "dd": _TERMS,
    "td": _CELLS,
    "th": _CELLS,
    "tr": {"tr", *_CELLS},
}

# Containers without a class or id are grouped together even when unrelated, so they get a lower weight.
_FAMILY_SHARE, _UNNAMED_SHARES = 0.7, {"div": 0.5, "td": 0.5}
_CONTENT_BONUS, _TITLE_BONUS = 1.3, 2
_BLOCKS_FROM_TITLE = 2
_WRAPPER_SHARE = 0.6
_MENU_LINK_SHARE, _MENU_CAPTION_CHARS = 0.7, 40


class _Element:
    def __init__(
        self,
        tag: str,
        kind: ElementKind,
        parent: _Element | None,
        path: int,
        first_block: int,
    ):
        self.tag = tag
        self.kind = kind
        self.parent = parent
        self.path = path
        self.first_block = first_block
        self.end_block = None
        self.in_link = kind.is_link or bool(parent and parent.in_link)
        self.in_content = kind.is_content or bool(parent and parent.in_content)
        self.has_title = tag in ("h1", "main")
        self.has_article = tag == "article"
        self.is_dropped = False
        self.is_part = tag == "section" or (kind.is_content and tag != "article")
        self.links = int(kind.is_link)
        self.own_prose = self.prose = self.linked = self.score = 0


class Page:
    """A parsed HTML page. Like a browser, it accepts any input, including unclosed, doubly closed or truncated tags."""

    def __init__(self, html: str):
        self._elements = [_Element("", ElementKind("body"), None, 0, 0)]
        self._paths: dict[tuple[int, str], int] = {}
        self._blocks: list[tuple[_Element, str]] = []
        self._families: dict[_Element, Counter[str]] = {}
        self._parse(html)
        self._drop_boilerplate()
        self._kept = [
            index
            for index, (owner, _) in enumerate(self._blocks)
            if not owner.is_dropped
        ]
        self._score()

    def best_path(self) -> str | None:
        """Return the path of the container with the most prose, preferring one near the title, or None if no prose."""
        candidates = [
            el
            for el in reversed(self._elements)
            if el.score and (el.tag in CONTAINER_TAGS or not el.parent)
        ]
        element = max(candidates, key=self._merit, default=None)
        steps = []
        while element:
            steps.append(element.kind.step)
            element = element.parent
        return " ".join(reversed(steps)) or None

    def text_at(self, path: str) -> str | None:
        """Return the title and text blocks of the container at ``path``, one per line, or None if nothing matches.

        If several containers match, use the highest-scoring one, plus its matching siblings if marked as content.
        """
        path_id = 0
        for step in path.split(" ")[1:]:
            path_id = self._paths.get((path_id, step))
        matches = [
            element
            for element in self._elements
            if element.path == path_id and not element.is_dropped
        ]
        if not matches:
            return None
        best = max(matches, key=self._merit)
        parts = [
            el
            for el in matches
            if el is best or (best.is_part and el.parent is best.parent)
        ]
        blocks = [
            block
            for part in parts
            for block in self._blocks[part.first_block : part.end_block]
        ]
        blocks = [(owner, text) for owner, text in blocks if not owner.is_dropped]
        lacks_title = blocks and all(owner.tag != "h1" for owner, _ in blocks)
        return "\n".join(
            [
                *(self._titles_near(parts[0])[-1:] if lacks_title else []),
                *(text for _, text in blocks),
            ]
        )

    def _merit(self, element: _Element) -> float:
        group_score = (
            self._families.get(element.parent, {}).get(element.kind.step, 0)
            if element.is_part
            else 0
        )
        bonus = _CONTENT_BONUS**element.kind.is_content * _TITLE_BONUS ** bool(
            self._titles_near(element)
        )
        return max(element.score, group_score) * bonus

    def _titles_near(self, element: _Element) -> list[str]:
        start = bisect_left(self._kept, element.first_block)
        nearby_indices = self._kept[max(0, start - _BLOCKS_FROM_TITLE) : start + 1]
        return [
            text
            for owner, text in map(self._blocks.__getitem__, nearby_indices)
            if owner.tag == "h1"
        ]

    def _parse(self, html: str) -> None:
        """Build the element tree and text blocks. Inline tags become elements only if they are links or excluded."""
        current, open_tags = self._elements[0], Counter()
        owner, fragments, link_chars, suppressed_by = current, [], 0, None

        def flush_block() -> None:
            nonlocal link_chars
            if text := " ".join("".join(fragments).split()):
                self._blocks.append((owner, text))
                owner.own_prose += max(len(text) - link_chars, 0)
                owner.linked += link_chars
            fragments.clear()
            link_chars = 0

        def close_element() -> str:
            nonlocal current, suppressed_by
            closed, current = current, current.parent
            if fragments and closed.tag in BLOCK_TAGS:
                flush_block()
            closed.end_block = len(self._blocks)
            suppressed_by = None if closed is suppressed_by else suppressed_by
            open_tags[closed.tag] -= 1
            return closed.tag

        for text, tag, is_end_tag, attributes in iter_tags(html):
            if text and not suppressed_by:
                owner = owner if fragments else _get_parent_if_link(current)
                fragments.append(unescape(text))
                link_chars += len(fragments[-1].strip()) if current.in_link else 0
            if fragments and tag in BLOCK_TAGS:
                flush_block()
            if is_end_tag:
                while open_tags[tag] and close_element() != tag:
                    pass
            elif tag and tag not in VOID_TAGS:
                kind, suppress_text = classify_element(tag, attributes), False
                if tag in BLOCK_TAGS:
                    while open_tags["p"] or _get_parent_if_link(
                        current
                    ).tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                        close_element()
                else:
                    suppress_text = (
                        (kind.is_clutter or kind.is_barred)
                        and tag not in ("html", "body")
                        and not open_tags["pre"]
                    )
                    if not (suppress_text or kind.is_link) or f" {attributes}".endswith(
                        (" /", '"/', "'/")
                    ):
                        continue
                    if tag == current.tag == "a":
                        close_element()
                path_id = self._paths.setdefault(
                    (current.path, kind.step), len(self._paths) + 1
                )
                current = _Element(tag, kind, current, path_id, len(self._blocks))
                self._elements.append(current)
                open_tags[tag] += 1
                suppressed_by = suppressed_by or (current if suppress_text else None)
        flush_block()

    def _drop_boilerplate(self) -> None:
        """Drop link lists, and layout or boilerplate not wrapping the article. Keep the title in the article header."""
        root, *descendants = self._elements
        for element in reversed(self._elements):
            parent = element.parent
            element.prose += element.own_prose
            element.is_dropped = element.kind.is_barred or (
                element.kind.is_clutter and not element.has_title
            )
            if parent and not element.is_dropped:
                parent.prose += element.prose
                parent.linked += element.linked
                parent.links += element.links
                parent.has_title |= element.has_title
                parent.has_article |= element.has_article
        for element in descendants:
            parent, kind = element.parent, element.kind
            has_most_prose = (
                element.prose > _WRAPPER_SHARE * root.prose
                and element.end_block != element.first_block + 1
            )
            is_wrapper = (element.has_title or element.has_article) and has_most_prose
            element.is_dropped |= (
                (kind.is_frame or kind.is_clutter) and not is_wrapper
            ) or _is_menu(element)
            is_title = (
                element.tag in HEADING_TAGS
                and "header" in parent.kind.step
                and parent.parent.in_content
            )
            element.is_dropped |= (
                parent.parent if is_title and not parent.kind.is_clutter else parent
            ).is_dropped

    def _score(self) -> None:
        """Score each container as its own prose length plus a fraction of its best group of similar child containers.

        This lets the sections of an article add up, while a wrapper gains nothing from an adjacent sidebar.
        """
        for element in reversed(self._elements):
            parent = element.parent
            if not element.is_dropped:
                group_scores = self._families.get(element, {}).items()
                weighted_scores = (
                    score * _UNNAMED_SHARES.get(step, _FAMILY_SHARE)
                    for step, score in group_scores
                )
                element.score += element.own_prose + max(weighted_scores, default=0)
            if not parent or parent.is_dropped:
                continue
            if element.tag not in CONTAINER_TAGS or parent.tag == "article":
                parent.score += element.score
            else:
                self._families.setdefault(parent, Counter())[
                    element.kind.step
                ] += element.score


def _get_parent_if_link(element: _Element) -> _Element:
    return element.parent if element.tag == "a" else element


def _is_menu(element: _Element) -> bool:
    """Return whether the element is mostly links, with little text beyond a caption and separators."""
    if (
        not element.links
        or element.tag not in ("ul", "ol", "div", "td", "section")
        or element.has_title
    ):
        return False
    is_mostly_links = element.linked > _MENU_LINK_SHARE * (
        element.linked + element.prose
    )
    has_enough_links = element.links > 1 or element.tag == "div"
    return (
        is_mostly_links
        and has_enough_links
        and element.prose < _MENU_CAPTION_CHARS + len(" | ") * element.links
    )
