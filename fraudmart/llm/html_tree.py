"""Parse HTML into text blocks within nested elements, and flag boilerplate."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

_TAG = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))|[!?][^>]*>?"""
    r"""|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# These numeric character references are out of range, and Python refuses to parse the longest ones.
_OVERLONG_NUMBER = re.compile(r"&#[0-9]{32,};?")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Modifier classes such as "has-sidebar" or "tag-social" do not identify an element's role.
_MODIFIER_CLASS = re.compile(
    r"(?:has|no|with|without|is|tag|category|topic)[-_]|.*[-_]with[-_]"
)

_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in "script style title textarea noscript iframe noembed noframes".split()
}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | {"p"}
_CONTAINER_TAGS = set(
    "article main section div td center form nav header footer aside".split()
)
_LAYOUT_TAGS = {"div", "table", "tr", "td"}
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _HEADING_TAGS
    | set(
        "p ul ol li dl dt dd table tr th caption blockquote pre figure figcaption address details"
        " summary fieldset hgroup menu dialog br hr".split()
    )
)
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}
_BOILERPLATE_TAGS = set(
    "nav header footer aside menu dialog form button select label template svg canvas video audio"
    " object".split()
)
_BOILERPLATE_ROLES = set(
    "navigation banner contentinfo complementary search form menu menubar dialog alertdialog"
    " alert".split()
)
_COMMENT_NAMES = set(
    "comment comments commentlist reply replies respond responses disqus".split()
)
_BOILERPLATE_NAMES = _COMMENT_NAMES | set(
    "nav navbar navigation menu menubar topbar toolbar breadcrumb breadcrumbs pagination pager"
    " header masthead footer copyright sidebar aside widget ad ads adv advert adverts advertisement"
    " advertising adsense adsbygoogle sponsor sponsored promo banner cookie cookies consent gdpr"
    " notice popup modal newsletter subscribe signup login share sharing social related"
    " recommended trending".split()
)
_ARTICLE_NAMES = set("article entry post story".split())
# A container that starts with one of these headings is boilerplate, regardless of its class.
_BOILERPLATE_HEADING = re.compile(
    r"(?:\d+ |reader )?(?:comments?|replies|kommentare|commentaires|comentarios"
    r"|leave a (?:reply|comment)|related (?:articles|posts|stories)"
    r"|advertisement|sponsored|anzeige|publicité|publicidad)[\W\d]*",
    re.IGNORECASE,
)
# Cap nesting depth, as browsers do. Deeper text is assigned to the deepest open element.
_MAX_DEPTH = 256
_MENU_LINKS, _MENU_LINK_SHARE = 3, 0.75


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element with the range of text blocks it spans and their aggregate statistics.

    ``parent`` is the nearest block-level ancestor. ``is_furniture`` flags boilerplate, and
    ``may_be_wrapper`` means it could instead wrap the content, such as a form around the whole
    page. ``prose`` and ``linked`` count non-link and link characters, respectively.
    """

    tag: str
    parent: "Element | None"
    start: int
    end: int = 0
    place: int = 0
    divisions: int = 0
    names: tuple[str, ...] = ()
    is_article: bool = False
    is_furniture: bool = False
    may_be_wrapper: bool = False
    holds_title: bool = False
    has_paragraphs: bool = False
    prose: int = 0
    linked: int = 0
    links: int = 0

    @property
    def is_container(self) -> bool:
        """Whether this is a container. A single-block ``div`` with no class or id is a paragraph."""
        is_paragraph_div = (
            self.tag == "div" and not self.names and self.end - self.start == 1
        )
        return self.tag in _CONTAINER_TAGS and not is_paragraph_div

    @property
    def step(self) -> tuple[str, ...]:
        """The path segment: tag, classes and id. Unnamed layout elements use their sibling index."""
        return self.tag, *(self.names or [str(self.place)] * (self.place > 0))

    def ancestry(self) -> Iterator["Element"]:
        element = self
        while element:
            yield element
            element = element.parent

    def paths(self) -> tuple[str, str]:
        """Return the exact tag-class path and its generalized form.

        The generalized form keeps only each element's first class or id and normalizes digits.
        """
        segments = [element.step for element in self.ancestry()][::-1]
        general_path = re.sub(
            r"\d+", "0", "/".join(".".join(segment[:2]) for segment in segments)
        )
        return "/".join(map(".".join, segments)), f"~{general_path}"


class TextBlock(NamedTuple):
    """A line of text with its non-link character count and enclosing element."""

    text: str
    prose: int
    element: Element


class HtmlTree:
    """A parsed page. Malformed markup is repaired in linear time, roughly as a browser would."""

    def __init__(self, html: str):
        self.body = Element("body", None, 0)
        self.blocks: list[TextBlock] = []
        self._suspects: list[Element] = []
        self.empty_containers: list[Element] = []
        self._open = [self.body]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._linked = self._muted = 0

        pos = 0
        while match := _TAG.search(html, pos):
            self._add_text(html[pos : match.start()])
            pos = match.end()
            is_end_tag, tag, attributes = match.groups("")
            tag = tag.lower()
            if is_end_tag:
                self._end_tag(tag)
            elif tag in _RAW_TEXT_ENDS and not attributes.endswith("/"):
                pos = _RAW_TEXT_ENDS[tag].search(html, pos).end()
            elif tag not in ("", "html", "head", "body"):
                self._start_tag(tag, attributes)
        self._add_text(html[pos:])
        self._end_block()
        while self._open:
            self._close()
        self.is_content = self._outside_furniture()

    def _outside_furniture(self) -> list[bool]:
        """Return a mask that is True for each block outside all boilerplate elements.

        A form, or an element with a boilerplate class or id, is kept if it contains the title and
        most of the non-link text.
        """
        is_content = [True] * len(self.blocks)
        for element in self._suspects:
            wraps_content = element.holds_title and element.prose > max(
                self.body.prose * 0.6, 80
            )
            if not (element.may_be_wrapper and wraps_content):
                is_content[element.start : element.end] = [False] * (
                    element.end - element.start
                )
        return is_content

    def _add_text(self, text: str) -> None:
        if text and not self._muted:
            self._pieces.append(unescape(_OVERLONG_NUMBER.sub("\ufffd", text)))
            if self._open_tags["a"]:
                self._linked += len(self._pieces[-1].strip())

    def _end_block(self) -> None:
        if self._pieces:
            text = " ".join("".join(self._pieces).split())
            if text:
                element = self._open[-1]
                link_chars = min(self._linked, len(text))
                element.prose += len(text) - link_chars
                element.linked += link_chars
                self.blocks.append(TextBlock(text, len(text) - link_chars, element))
            self._pieces, self._linked = [], 0

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while tag != "br" and (
                open_tag := self._open_block().tag
            ) in _IMPLIED_END_TAGS.get(tag, {"p"}):
                self._end_tag(open_tag)
        elif tag == "a":
            self._end_tag("a")
        is_self_closing = (
            attributes.endswith("/") and tag != "a" and tag not in _BLOCK_TAGS
        )
        if tag in _VOID_TAGS or is_self_closing or len(self._open) >= _MAX_DEPTH:
            return

        element = Element(tag, self._open_block(), len(self.blocks))
        if tag in _LAYOUT_TAGS:
            element.place = element.parent.divisions = element.parent.divisions + 1
        element.is_article, element.holds_title = tag == "article", tag in (
            "h1",
            "main",
            "article",
        )
        is_article_header = tag == "header" and self._open_tags["article"]
        element.is_furniture = tag in _BOILERPLATE_TAGS and not is_article_header
        element.may_be_wrapper = tag == "form"
        if attributes and tag != "a":
            self._read_attributes(element, attributes)
        self._muted += element.is_furniture and tag not in _BLOCK_TAGS
        self._open.append(element)
        self._open_tags[tag] += 1

    def _read_attributes(self, element: Element, attributes: str) -> None:
        values = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(attributes)
        }
        element.names = (
            *values.get("class", "").split(),
            *values.get("id", "").split(),
        )
        element.is_article |= values.get("itemprop") == "articleBody"
        element.is_article |= element.tag == "div" and not _ARTICLE_NAMES.isdisjoint(
            element.names
        )
        is_hidden = "hidden" in values or _HIDDEN_STYLE.search(values.get("style", ""))
        if is_hidden or values.get("role") in _BOILERPLATE_ROLES:
            element.is_furniture, element.may_be_wrapper = True, False
        # Avoid false positives: heading ids are derived from their text, and syntax highlighters
        # use their own "comment" class.
        in_code = self._open_tags["pre"] or self._open_tags["code"]
        if (
            element.is_furniture
            or in_code
            or element.tag in _HEADING_TAGS
            or element.tag == "main"
        ):
            return
        joined_names = " ".join(
            name for name in element.names if not _MODIFIER_CLASS.match(name)
        )
        tokens = {token.lower() for token in _NAME_PART.findall(joined_names)}
        if tokens & _ARTICLE_NAMES:
            tokens.discard("header")
        element.is_furniture = bool(tokens & _BOILERPLATE_NAMES)
        element.may_be_wrapper = not tokens & _COMMENT_NAMES

    def _open_block(self) -> Element:
        element = self._open[-1]
        return element if element.tag in _BLOCK_TAGS else element.parent or element

    def _end_tag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if not self._open_tags[tag]:
            return
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag == tag:
                while len(self._open) > depth:
                    self._close()
                return
            if tag not in _BLOCK_TAGS and self._open[depth].tag in _CONTAINER_TAGS:
                return

    def _close(self) -> None:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        self._muted -= element.is_furniture and element.tag not in _BLOCK_TAGS
        element.end = len(self.blocks)
        if (
            element.start < element.end
            and element.is_container
            and not element.holds_title
        ):
            first_text, _, owner = self.blocks[element.start]
            is_own_text = owner is element or (
                owner.tag in _HEADING_TAGS and owner.parent is element
            )
            if is_own_text and _BOILERPLATE_HEADING.fullmatch(first_text):
                element.is_furniture, element.may_be_wrapper = True, False
        is_menu = (
            element.links >= _MENU_LINKS
            and element.linked > _MENU_LINK_SHARE * (element.linked + element.prose)
            and not (element.holds_title or element.tag in ("p", "body"))
            and not any(ancestor.is_article for ancestor in element.ancestry())
        )
        if element.is_furniture or is_menu:
            self._suspects.append(element)
        elif element.start == element.end and element.is_container:
            self.empty_containers.append(element)
        if parent := element.parent:
            if not is_menu and (element.may_be_wrapper or not element.is_furniture):
                parent.prose += element.prose
                parent.holds_title |= element.holds_title
            if not (is_menu or element.is_furniture):
                parent.has_paragraphs |= (
                    element.tag in _PARAGRAPH_TAGS and element.prose > 0
                )
                parent.linked += element.linked
                parent.links += element.links + (element.tag == "a")
