"""Split a web page into lines, one per text block, using a streaming HTML parser.

Each line records its tag count, the length of its link text, its enclosing container, and whether
the markup identifies it as boilerplate: a menu, header, footer, sidebar, notice, ad, form or user
comment.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# HTML tags grouped by their role in a page.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer header menu nav".split())
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_FORMATTING_TAGS = set("b em font i strong u".split())
_CONTAINER_TAGS = set("article center div form main section td".split())
_TEXT_BLOCK_TAGS = set(
    "address blockquote body caption dd details dl dt fieldset figcaption figure hgroup hr html "
    "legend li ol p pre summary table tbody tfoot th thead tr ul".split()
)
_TABLE_AND_PRE_TAGS = set("caption pre td th".split())
_BLOCK_TAGS = _BOILERPLATE_TAGS | _HEADING_TAGS | _CONTAINER_TAGS | _TEXT_BLOCK_TAGS
# Classes and ids on these tags describe the page's topic, so they are ignored. So are those inside
# code blocks, which only control syntax highlighting.
_TOPIC_NAMED_TAGS = {"html", "body", "main", "h1"}
# Open blocks that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Role, class or id tokens that indicate boilerplate.
_BOILERPLATE_KEYWORDS = set(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner "
    "breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "copyright dialog disqus footer gdpr masthead menu menubar modal nav navbar navigation "
    "newsletter notice pager pagination popup promo related replies reply search share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar topbar".split()
)
# Class or id tokens that indicate an article, used to tell its header from the site header.
_ARTICLE_KEYWORDS = set("article entry post story".split())
# Tokens that mark a class name as describing the page's layout or topic, as in "has-sidebar".
_QUALIFIERS = set("category has no tag with without".split())
_NAME_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Truncate to eight digits: that is already outside the Unicode range, and Python refuses to parse
# integers with thousands of digits.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Above this many characters, text under an <h1> is treated as an article, not a site tagline.
_WRAPPED_PROSE_THRESHOLD = 300


@dataclass(eq=False)
class Container:
    """An element that groups text blocks.

    ``family`` is a group key shared by siblings with the same tag and class, or None for the root.
    """

    family: object
    declared: str = ""
    parent: "Container | None" = None
    tag: str = ""
    # Index of the first line after the container.
    end: int = 0


@dataclass(eq=False)
class _Element:
    tag: str
    container: Container
    style: str = ""
    block_depth: int = 0
    first_line: int = 0
    unseen: bool = False
    # Number of boilerplate elements among this element and its ancestors.
    furniture: int = 0
    # Whether it is boilerplate only by heuristic (e.g. a keyword or <form>) and may wrap the page.
    doubtful: bool = False
    in_story: bool = False
    in_byline: bool = False
    in_link: bool = False


@dataclass
class Line:
    pieces: list[str] = field(default_factory=list)
    text: str = ""
    number: int = 0
    tags: int = 0
    links: int = 0
    linked: int = 0
    furniture: int = 0
    heading: str = ""
    container: Container | None = None
    # Tag and class of a container that wraps only this line and therefore acts as a paragraph.
    box: tuple[str, str] | None = None
    # Whether the line is inside a table, code block or section.
    inset: bool = False


class LineReader(HTMLParser):
    """Converts parser events into lines using a stack of open elements, without building a DOM."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self._stack = [_Element("", Container(family=None))]
        self._open = Counter()
        self._lines = []
        self._line = Line()
        self._after_break = False

    def read(self, html: str) -> list[Line]:
        self.feed(_DECIMAL_REFERENCE.sub(r"&#\1", html))
        # Skip close() if the page ends in truncated markup, which it would emit as text.
        if not re.match("<[a-zA-Z/!?]", self.rawdata):
            self.close()
        self._end_line()
        self._close_from(1)
        return self._lines

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the base method usually raises."""
        return self.parse_bogus_comment(start, report)

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (block := self._stack[self._stack[-1].block_depth]).tag in (
                "p",
                *tags_to_close,
            ):
                self._close_from(block.block_depth)
        elif tag == "br":
            if self._after_break:
                self._end_line()
            self._line.pieces.append(" ")
        self._after_break = tag == "br"
        self._line.tags += 1
        if tag not in _VOID_TAGS:
            self._stack.append(
                self._element(tag, {key: value or "" for key, value in attributes})
            )
            self._open[tag] += 1
            self._line.links += tag == "a" and self._stack[-1].in_link

    def handle_endtag(self, tag: str) -> None:
        self._line.tags += 1
        if tag in _BLOCK_TAGS:
            self._end_line()
        if self._open[tag]:
            depth = len(self._stack) - 1
            while self._stack[depth].tag != tag:
                depth -= 1
            # A formatting end tag such as </b> does not close blocks opened inside it.
            if tag not in _FORMATTING_TAGS or depth > self._stack[-1].block_depth:
                self._close_from(depth)

    def handle_data(self, data: str) -> None:
        element, line = self._stack[-1], self._line
        block = self._stack[element.block_depth]
        if element.unseen or element.furniture > block.furniture:
            return
        line.pieces.append(data)
        self._after_break &= data.isspace()
        if element.in_link and block.tag not in _HEADING_TAGS:
            line.linked += len(" ".join(data.split()))
        if line.container is None:
            line.container = element.container
            line.heading = block.tag if block.tag in _HEADING_TAGS else ""
            line.furniture = element.furniture + (
                element.in_byline and not line.heading
            )
            line.inset = block.tag in _TABLE_AND_PRE_TAGS or line.container.tag in (
                "section",
                "td",
            )

    def _element(self, tag: str, attributes: dict[str, str]) -> _Element:
        parent = self._stack[-1]
        ignore_tokens = (
            tag in _TOPIC_NAMED_TAGS or self._open["pre"] or self._open["code"]
        )
        tokens = set() if ignore_tokens else _extract_name_tokens(attributes)
        role = _get_semantic_role(tag, attributes)
        in_article = parent.in_story or bool(role or tokens & _ARTICLE_KEYWORDS)
        is_header = tag == "header" or ("header" in tokens and tag not in _HEADING_TAGS)
        # An article header contains the title, which is content, and a byline, which is not.
        is_article_header = is_header and in_article
        is_boilerplate = tag in _BOILERPLATE_TAGS and not is_article_header
        has_boilerplate_name = bool(tokens & _BOILERPLATE_KEYWORDS) or (
            is_header and not is_article_header
        )
        # Treat a nested <article> as a comment on the outer article.
        is_nested_article = tag == "article" and self._open["article"] > 0
        maybe_boilerplate = not is_boilerplate and (
            tag == "form" or has_boilerplate_name or is_nested_article
        )

        container = parent.container
        if role and container.declared != "article":
            container = Container(object(), role)
        elif tag in _CONTAINER_TAGS and not container.declared:
            container = Container(
                (parent, tag, attributes.get("class")), parent=container, tag=tag
            )
        return _Element(
            tag,
            container,
            style=attributes.get("class", ""),
            block_depth=len(self._stack) if tag in _BLOCK_TAGS else parent.block_depth,
            first_line=len(self._lines),
            unseen=parent.unseen or tag in _NON_TEXT_TAGS or _is_hidden(attributes),
            furniture=parent.furniture + (is_boilerplate or maybe_boilerplate),
            doubtful=maybe_boilerplate,
            in_story=in_article,
            in_byline=parent.in_byline or is_article_header,
            in_link=parent.in_link or (tag == "a" and "href" in attributes),
        )

    def _close_from(self, depth: int) -> None:
        while len(self._stack) > depth:
            element = self._stack.pop()
            self._open[element.tag] -= 1
            if element.tag in _BLOCK_TAGS:
                self._end_line()
            if element.doubtful and self._wraps_page(element):
                for line in self._lines[element.first_line :]:
                    line.furniture -= 1
            if element.tag in _CONTAINER_TAGS and not element.container.declared:
                self._settle(element)

    def _settle(self, element: _Element) -> None:
        """Classify a closed container as a paragraph, standalone titled block or group member."""
        element.container.end = len(self._lines)
        if len(self._lines) == element.first_line + 1:
            line = self._lines[-1]
            if line.container is element.container:
                line.container, line.box = self._stack[-1].container, (
                    element.tag,
                    element.style,
                )
        elif not element.style:
            first_lines = self._lines[element.first_line : element.first_line + 2]
            if any(line.heading == "h1" for line in first_lines):
                element.container.family = element

    def _wraps_page(self, element: _Element) -> bool:
        """Return True if the element contains the page's main region or an article with an h1."""
        inner_lines = self._lines[element.first_line :]
        content_lines = [
            line for line in inner_lines if line.furniture == element.furniture
        ]
        roles = {
            line.container.declared
            for line in content_lines
            if line.container is not element.container
        }
        if "main" in roles:
            return True
        if not any(line.heading == "h1" for line in content_lines):
            return False
        text_length = sum(
            len(line.text) - line.linked for line in content_lines if not line.heading
        )
        return "article" in roles or text_length > _WRAPPED_PROSE_THRESHOLD

    def _end_line(self) -> None:
        line = self._line
        line.text, line.pieces = " ".join("".join(line.pieces).split()), []
        if line.text:
            line.number = len(self._lines)
            self._lines.append(line)
            self._line = Line()
        else:
            line.container, line.links = None, 0


def _extract_name_tokens(attributes: dict[str, str]) -> set[str]:
    tokens = set()
    for key in attributes.keys() & {"class", "id", "role"}:
        for name in attributes[key].split():
            words = [word.lower() for word in _NAME_TOKEN.findall(name)]
            if _QUALIFIERS.isdisjoint(words[:-1]):
                tokens.update(words)
    return tokens


def _get_semantic_role(tag: str, attributes: dict[str, str]) -> str:
    """Return "article" or "main" if the markup declares that role, otherwise an empty string."""
    if attributes.get("itemprop") == "articleBody":
        return "article"
    return next(
        (role for role in ("article", "main") if role in (tag, attributes.get("role"))),
        "",
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    if "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return True
    return "style" in attributes and bool(_HIDDEN_STYLE.search(attributes["style"]))
