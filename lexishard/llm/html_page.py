"""Parse an HTML page into a tree of containers and their text blocks."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

PATH_SEPARATOR = ">"

# Fraction of a container's score that propagates to its parent, so the parent only scores higher if
# it adds enough text. Siblings of the same kind are parts of one text and propagate their full score.
PARENT_SCORE_DECAY = 0.6
MIN_PLAIN_SIBLINGS = 6
TAG_BONUS = {"article": 3.0, "main": 1.5}
HEADLINE_BONUS = 2.0
MENU_MIN_LINKS = 3
MENU_LINK_DENSITY = 0.8


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Element categories, based on the HTML standard.
_VOID_TAGS = _word_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_INLINE_TAGS = _word_set(
    "a abbr b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark "
    "nobr picture q s samp select small source span strike strong sub sup svg time tt u var wbr"
)
_RAW_TEXT_TAGS = _word_set(
    "iframe noembed noframes noscript script style textarea title"
)
_CONTAINER_TAGS = _word_set("article body center div form main section td")
_MENU_CONTAINER_TAGS = _word_set("div dl ol section ul")
_HEADING_TAGS = _word_set("h1 h2 h3 h4 h5 h6")
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Boilerplate is detected by an element's tag, its role, or a keyword in its class or id.
# A keyword match is ignored if the element contains a <main> or an <article> with a headline.
_BOILERPLATE_TAGS = _word_set(
    "aside audio button canvas dialog footer menu nav object select svg template video"
)
_BOILERPLATE_ROLES = _word_set(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search"
)
_BOILERPLATE_WORDS = _word_set(
    "ad ads adsbygoogle advert adverts advertisement advertising banner breadcrumb breadcrumbs "
    "comment comments consent cookie cookies disqus footer gdpr masthead menu modal nav navigation "
    "newsletter notice pager pagination popup promo related replies reply share sharing social "
    "sponsor sponsored subscribe toolbar topbar"
)
# Keywords are often concatenated with a container suffix, as in "commentlist".
_CONTAINER_SUFFIXES = _word_set(
    "area banner bar block box container form links list section slot wrap wrapper"
)
_BOILERPLATE_NAMES = _BOILERPLATE_WORDS | {
    word + suffix for word in _BOILERPLATE_WORDS for suffix in _CONTAINER_SUFFIXES
}
# These often appear on whole-page wrappers, so a nested headline is enough to ignore the match.
_WRAPPER_WORDS = _word_set("aside side sidebar widget")

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
      | <[!?/][^>]*(?:>|\Z)""",
    re.S | re.X,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_END = {tag: re.compile(rf"</{tag}\b[^>]*>?", re.I) for tag in _RAW_TEXT_TAGS}
_STATE_CLASS = re.compile(r"(?:^|[-_])(?:has|is|no|not|with|without|tag|category)[-_]")
_TOGGLE_CLASS = re.compile(r"[-_](?:open|closed|on|off|enabled|disabled|allowed|free)$")
_COMMENTS_HEADING = re.compile(
    r"\d+ (?:comments?|repl(?:y|ies))|comments ?\(\d+\)|leave a (?:comment|reply)", re.I
)
_CLASS_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_GENERATED_ID_PART = re.compile(r"(?<![a-z0-9])[a-z]*\d[a-z0-9]*")
_OVERSIZED_CHAR_REF = re.compile(r"&#\d{32,};?")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element, with the range of text blocks it contains and their aggregate statistics."""

    tag: str
    step: str
    parent: Element | None
    block: Element | None = None
    clutter: bool = False
    named_as_clutter: bool = False
    maybe_wrapper: bool = False
    first_block: int = 0
    end_block: int | None = None
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    score: float = 0.0
    has_headline: bool = False
    holds_content: bool = False
    holds_article: bool = False

    def merit(self) -> float:
        """Score how likely this element is to be the main text container."""
        headline_bonus = HEADLINE_BONUS if self.has_headline and self.parent else 1
        return self.score * TAG_BONUS.get(self.tag, 1) * headline_bonus

    def path(self) -> str:
        """Return the tag and class path from the body, without positions or generated ids."""
        steps, element = [], self
        while element:
            steps.append(element.step)
            element = element.parent
        return PATH_SEPARATOR.join(reversed(steps))


class Page:
    """A parsed HTML page. Accepts malformed markup and arbitrarily deep nesting."""

    def __init__(self, html: str) -> None:
        parser = _PageParser(html)
        self._elements = parser.elements
        self._blocks = parser.blocks
        sibling_counts = Counter(
            (element.parent, element.step) for element in self._elements
        )
        for element in reversed(self._elements[1:]):
            _propagate_to_parent(
                element, element.parent, sibling_counts[element.parent, element.step]
            )
        for element in self._elements[1:]:
            element.clutter |= element.parent.clutter

    def best_container(self) -> Element | None:
        """Return this page's highest-scoring container, or None if it has no main text."""
        containers = [
            element for element in self._elements if element.tag in _CONTAINER_TAGS
        ]
        return max(
            _filter_content_elements(containers), key=Element.merit, default=None
        )

    def containers_at(self, path: str) -> list[Element]:
        """Return the non-boilerplate elements at ``path`` that contain text, in document order."""
        steps = path.split(PATH_SEPARATOR)
        depths = {None: 0}
        for element in self._elements:
            depth = depths.get(element.parent, len(steps))
            if depth < len(steps) and element.step == steps[depth]:
                depths[element] = depth + 1
        return _filter_content_elements(
            [element for element, depth in depths.items() if depth == len(steps)]
        )

    def text_of(self, container: Element) -> str:
        """Join a container's non-boilerplate text blocks in document order."""
        blocks = self._blocks[container.first_block : container.end_block]
        return " ".join(text for owner, text in blocks if not owner.clutter)


def _filter_content_elements(elements: list[Element]) -> list[Element]:
    return [element for element in elements if element.chars and not element.clutter]


def _propagate_to_parent(element: Element, parent: Element, n_siblings: int) -> None:
    """Decide whether an element is boilerplate, and if not, add its statistics to its parent."""
    element.holds_content |= element.tag in ("h1", "main")
    element.holds_article |= (
        element.tag in ("article", "main") and element.holds_content
    )
    is_menu = (
        element.tag in _MENU_CONTAINER_TAGS
        and element.links >= MENU_MIN_LINKS
        and element.link_chars >= MENU_LINK_DENSITY * element.chars
    )
    element.clutter |= (is_menu or element.maybe_wrapper) and not element.holds_content
    element.clutter |= element.named_as_clutter and not element.holds_article
    if element.clutter:
        return
    is_repeated = n_siblings >= (
        MIN_PLAIN_SIBLINGS if element.step in ("div", "td") else 2
    )
    skip_decay = (
        is_repeated and element.tag != "article"
    ) or element.tag not in _CONTAINER_TAGS
    parent.chars += element.chars
    parent.link_chars += element.link_chars
    parent.links += element.links + (element.tag == "a")
    parent.score += element.score * (1 if skip_decay else PARENT_SCORE_DECAY)
    parent.has_headline |= element.tag == "h1" or (element.has_headline and skip_decay)
    parent.holds_content |= element.holds_content
    parent.holds_article |= element.holds_article


class _PageParser:
    """A single-pass HTML parser that closes unclosed elements much as a browser does."""

    def __init__(self, html: str) -> None:
        body = Element("body", "body", None)
        self.elements, self._stack = [body], [body]
        self.blocks: list[tuple[Element, str]] = []
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = self._inline_clutter = 0
        self._never_ended: set[str] = set()

        position = 0
        while match := _MARKUP.search(html, position):
            self._add_text(html[position : match.start()])
            position = match.end()
            closing, tag, attributes = match.groups()
            tag = (tag or "").lower()
            if tag in ("", "html", "head", "body"):
                continue
            if closing:
                self._close(tag)
            elif tag in _RAW_TEXT_TAGS:
                position = self._skip_raw_text(
                    html, position, tag, attributes.endswith("/")
                )
            else:
                self._open(tag, attributes)
        self._add_text(html[position:])
        self._end_block()

    def _skip_raw_text(
        self, html: str, start: int, tag: str, self_closing: bool
    ) -> int:
        """Return the offset at which parsing resumes after a raw text element.

        An element with no end tag consumes the rest of the page unless it is self-closing.
        """
        if tag not in self._never_ended and (
            end_tag := _RAW_TEXT_END[tag].search(html, start)
        ):
            return end_tag.end()
        self._never_ended.add(tag)
        return start if self_closing else len(html)

    def _current_block(self) -> Element:
        return self._stack[-1].block or self._stack[-1]

    def _add_text(self, text: str) -> None:
        if text and not self._inline_clutter:
            text = (
                unescape(_OVERSIZED_CHAR_REF.sub("\ufffd", text))
                if "&" in text
                else text
            )
            self._parts.append(text)
            if self._open_tags["a"]:
                self._link_chars += len(text.strip())

    def _end_block(self) -> None:
        if words := "".join(self._parts).split():
            owner = self._current_block()
            text = " ".join(words)
            if owner.tag in _HEADING_TAGS and owner.parent.first_block == len(
                self.blocks
            ):
                owner.parent.maybe_wrapper |= (
                    _COMMENTS_HEADING.fullmatch(text) is not None
                )
            self.blocks.append((owner, text))
            chars = len(text) - len(words) + 1
            link_chars = min(self._link_chars, chars)
            owner.chars += chars
            owner.link_chars += link_chars
            owner.score += chars - link_chars
        self._parts, self._link_chars = [], 0

    def _open(self, tag: str, attributes: str) -> None:
        is_inline = tag in _INLINE_TAGS
        if tag == "a":
            self._close("a")
        elif not is_inline:
            self._end_block()
        if tag in _VOID_TAGS or (tag == "svg" and attributes.endswith("/")):
            return
        while not is_inline and self._current_block().tag in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self._close(self._current_block().tag)

        element = Element(tag, tag, self._stack[-1], first_block=len(self.blocks))
        element.block = self._current_block() if is_inline else None
        _annotate_element(
            element,
            attributes,
            self._open_tags["article"] + self._open_tags["main"] > 0,
        )
        # In code blocks, classes such as "comment" are only syntax highlighting.
        if is_inline and not self._open_tags["pre"] + self._open_tags["code"]:
            element.clutter |= element.named_as_clutter
        self._inline_clutter += is_inline and element.clutter
        self._open_tags[tag] += 1
        self._stack.append(element)
        self.elements.append(element)

    def _close(self, tag: str) -> None:
        if tag in _HEADING_TAGS and self._current_block().tag in _HEADING_TAGS:
            tag = self._current_block().tag
        is_inline = tag in _INLINE_TAGS
        if not is_inline:
            self._end_block()
        while self._open_tags[tag] and (self._stack[-1].block or not is_inline):
            element = self._stack.pop()
            element.end_block = len(self.blocks)
            self._open_tags[element.tag] -= 1
            self._inline_clutter -= element.block is not None and element.clutter
            if element.tag == tag:
                break


def _semantic_classes(tag: str, class_attribute: str) -> list[str]:
    """Return an element's semantic CSS classes, excluding state classes such as "nav-open"."""
    classes = [
        name for name in class_attribute.split() if not _STATE_CLASS.search(name)
    ]
    stable_classes = [name for name in classes if not _TOGGLE_CLASS.search(name)]
    return stable_classes if stable_classes or tag in ("article", "main") else classes


def _annotate_element(element: Element, raw_attributes: str, in_article: bool) -> None:
    """Set an element's path step and boilerplate flags from its tag and attributes."""
    words = set()
    if raw_attributes:
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(raw_attributes)
        }
        classes = _semantic_classes(element.tag, attributes.get("class", ""))
        normalized_classes = {
            _GENERATED_ID_PART.sub("#", name.lower()) for name in classes
        }
        element.step = ".".join([element.tag, *sorted(normalized_classes)]).replace(
            PATH_SEPARATOR, ""
        )
        # The id of a heading or its anchor is a slug of its text, so it does not indicate a role.
        in_heading = (element.block or element).tag in _HEADING_TAGS
        element_id = "" if in_heading else attributes.get("id", "")
        names = " ".join([*classes, element_id, attributes.get("itemprop", "")])
        words = {word.lower() for word in _CLASS_WORD.findall(names)}
        # aria-label is free text, so only match its full value.
        words.add(attributes.get("aria-label", "").strip().lower())
        element.clutter = (
            "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or attributes.get("role", "").lower() in _BOILERPLATE_ROLES
            or _HIDDEN_STYLE.search(attributes.get("style", "")) is not None
        )
    is_header = element.tag == "header" or "header" in words
    belongs_to_article = in_article or not words.isdisjoint(
        ("article", "entry", "post")
    )
    element.clutter |= element.tag in _BOILERPLATE_TAGS or (
        is_header and not belongs_to_article
    )
    element.named_as_clutter = not words.isdisjoint(_BOILERPLATE_NAMES)
    element.maybe_wrapper = element.tag == "form" or not words.isdisjoint(
        _WRAPPER_WORDS
    )
