"""Strip markup and boilerplate from HTML, producing one line per text block. Runs in linear time on any input."""

import re
from collections import Counter
from dataclasses import dataclass

from flightstate.primitives.markup import tokenize_html

ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# HTML tags grouped by role.
NON_RENDERED_TAGS = ("script", "style", "title", "textarea", "noscript", "iframe")
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    "article aside body center dialog div footer form header main menu nav section td".split()
)
FLOW_TAGS = "address blockquote caption dd details dl dt fieldset figcaption figure li ol p pre summary table th tr ul"
BLOCK_TAGS = CONTAINER_TAGS | HEADING_TAGS | frozenset(FLOW_TAGS.split())
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template video".split()
)
# Maps each start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
}
# Words in class names, ids and ARIA roles that indicate boilerplate.
BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog aside banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog disclaimer disqus
    foot footer gdpr header login masthead menu menubar modal nav navbar navigation newsletter notice pager pagination
    popup promo related replies reply search share sharing side sidebar signup social sponsor sponsored subscribe
    toolbar topbar widget""".split()
)
# Headings that identify a boilerplate container with no descriptive class, id or role.
BOILERPLATE_HEADING = re.compile(
    r"(?i)[0-9 ]{0,9}(?:reader )?(?:comments?|replies|responses|leave a \w+|related \w+s|advertisement)[0-9 ():]{0,9}"
)
# Class name prefixes that describe layout or topic rather than boilerplate, e.g. "has-sidebar" or "tag-cookies".
MODIFIER_WORDS = frozenset("category has no tag with without".split())
# A boilerplate element with most of the page's text, and more characters than this, is treated as an article wrapper.
WRAPPER_CHARS = 200


@dataclass(eq=False)
class Element:
    """An HTML element with content statistics aggregated over its descendants."""

    tag: str
    parent: "Element | None"
    furniture: bool = False  # boilerplate or hidden content
    is_main: bool = False
    in_link: bool = False
    muted: bool = (
        False  # inside inline boilerplate, whose text is dropped without ending the line
    )
    block: "Element | None" = None
    article: "Element | None" = None
    first_line: int = 0
    chars: int = 0
    lines: int = 0
    holds_title: bool = False
    holds_main: bool = False


@dataclass(frozen=True)
class Line:
    """A block of text with its non-link character count and its enclosing block element."""

    text: str
    plain_chars: int
    block: Element


def extract_lines(html: str) -> list[Line]:
    """Return text blocks in document order, excluding scripts, styles, boilerplate and hidden elements."""
    parser = _PageParser()
    for tag, is_end, attributes, text in tokenize_html(html, NON_RENDERED_TAGS):
        if is_end:
            parser.close(tag)
        elif tag:
            parser.open(tag, attributes)
        if text:
            parser.add_text(text)
    return parser.finish()


class _PageParser:
    """A lenient parser that tracks element nesting and tolerates missing or unmatched end tags."""

    def __init__(self):
        self.current = root = Element("body", None)
        root.block = root
        self.elements, self.lines = [root], []
        self.open_tags = Counter()
        self.parts, self.link_chars = [], 0

    def add_text(self, text: str) -> None:
        if not self.current.muted:
            self.parts.append(text)
            self.link_chars += len(text.strip()) if self.current.in_link else 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS or tag in ("br", "hr"):
            self._end_line()
        if tag in VOID or (
            tag not in BLOCK_TAGS and tag != "a" and attributes.endswith("/")
        ):
            return
        while tag in BLOCK_TAGS and (
            (open_tag := self.current.block.tag) == "p"
            or open_tag in IMPLIED_END_TAGS.get(tag, ())
        ):
            self.close(open_tag)
        parent = self.current
        element = Element(
            tag, parent, tag in BOILERPLATE_TAGS, tag == "main", parent.in_link
        )
        element.first_line = len(self.lines)
        element.block = element if tag in BLOCK_TAGS else parent.block
        element.article = element if tag == "article" else parent.article
        if tag == "header" and parent.article:
            element.furniture = False
        if attributes:
            self._read_attributes(element, attributes)
        element.muted = tag not in BLOCK_TAGS and (parent.muted or element.furniture)
        self.elements.append(element)
        self.open_tags[tag] += 1
        self.current = element

    def close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
        while self.open_tags[tag] and (
            tag in BLOCK_TAGS or self.current.tag not in BLOCK_TAGS
        ):
            closed, self.current = self.current, self.current.parent
            self.open_tags[closed.tag] -= 1
            if closed.tag == tag:
                break

    def finish(self) -> list[Line]:
        self._end_line()
        root, *descendants = self.elements
        for element in reversed(descendants):
            element.holds_title |= element.tag == "h1"
            element.holds_main |= element.is_main or (
                element.article is element and element.holds_title
            )
            element.parent.chars += element.chars
            element.parent.lines += element.lines
            element.parent.holds_title |= element.holds_title
            element.parent.holds_main |= element.holds_main
        for element in descendants:
            element.furniture = element.parent.furniture or (
                element.furniture and not _is_wrapper(element, root)
            )
            element.is_main |= element.parent.is_main
        return [line for line in self.lines if not line.block.furniture]

    def _end_line(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            line = Line(text, max(len(text) - self.link_chars, 0), self.current.block)
            line.block.chars += line.plain_chars
            line.block.lines += 1
            if line.block.tag in HEADING_TAGS - {
                "h1"
            } and BOILERPLATE_HEADING.fullmatch(text):
                container = line.block.parent
                container.furniture |= (
                    container.parent is not None
                    and container.first_line == len(self.lines)
                )
            self.lines.append(line)
        self.parts, self.link_chars = [], 0

    def _read_attributes(self, element: Element, attributes: str) -> None:
        attrs = {
            name.lower(): "".join(value)
            for name, *value in ATTRIBUTE.findall(attributes)
        }
        element.in_link |= element.tag == "a" and "href" in attrs
        element.is_main |= attrs.get("role") == "main"
        if attrs.get("itemprop") == "articleBody" and not element.article:
            element.article = element
        element.furniture |= "hidden" in attrs or bool(
            HIDDEN_STYLE.search(attrs.get("style", ""))
        )
        if (
            element.tag in ("html", "body")
            or self.open_tags["code"]
            or self.open_tags["pre"]
        ):
            return
        for name in " ".join(
            attrs.get(key, "") for key in ("class", "id", "role")
        ).split():
            words = [word.lower() for word in NAME_PART.findall(name)]
            if words and words[0] not in MODIFIER_WORDS:
                allow_header = (
                    element.article
                    or element.tag in HEADING_TAGS
                    or words[0] in ("article", "entry", "post")
                )
                matched_words = BOILERPLATE_WORDS.intersection(words)
                element.furniture |= bool(
                    matched_words - {"header"} if allow_header else matched_words
                )


def _is_wrapper(element: Element, root: Element) -> bool:
    """Whether seeming furniture has the article inside, as an unclosed menu or a form around the whole page has."""
    min_text_ratio = (
        0.5 if element.holds_title else 0.9 if element.tag == "form" else 1.0
    )
    return element.holds_main or element.chars > max(
        min_text_ratio * root.chars, WRAPPER_CHARS
    )
