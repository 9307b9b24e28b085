"""Parsing of an HTML page into lines of text, one per block element."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Void elements, which have no content or end tag.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Region tags divide a page into regions; the other block tags only start a new line.
REGION_TAGS = set(
    "article aside body center div footer form header main nav section td".split()
)
PROSE_TAGS = set("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
BLOCK_TAGS = (
    REGION_TAGS
    | PROSE_TAGS
    | set(
        "address br caption dd details dl dt fieldset figcaption figure hr li ol summary table "
        "th tr ul".split()
    )
)

# Tags, ARIA roles, and class or id keywords that indicate boilerplate rather than main content.
BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form iframe menu nav noscript object select svg "
    "template video".split()
)
BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies share sidebar social sponsor sponsored subscribe widget".split()
)

# Class names with these words describe the layout or topic of content, as in "has-sidebar".
MODIFIER_WORDS = set("category has no tag with without".split())

# Unterminated markup matches to the end of the page, which keeps the scan linear in time.
_MARKUP = re.compile(
    r"""<(script|style|textarea|title)(?=[\s>]).*?(?:</\1[^>]*+>?|\Z)
    | <!--.*?(?:-->|\Z)
    | <[!?][^>]*+>?
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class ElementContext(NamedTuple):
    """The innermost element enclosing a text node, and the state inherited from its ancestors.

    Each ``region`` has a unique id. Regions whose tags and classes match up to the root, such as
    sibling sections of one text, share a ``path``. An article is a single region regardless of its
    contents. ``furniture`` is the tag of the enclosing boilerplate element, or empty if none.
    """

    tag: str = ""
    block: str = ""
    furniture: str = ""
    linked: bool = False
    in_article: bool = False
    region: int = 0
    path: int = 0


class Line(NamedTuple):
    text: str
    length: int
    link_length: int
    place: ElementContext


def parse_page_lines(html: str) -> list[Line]:
    """Return the text blocks in document order, excluding scripts, styles and marked boilerplate.

    Character references are decoded and whitespace is collapsed. Lengths exclude whitespace.
    """
    parser, position = _LineParser(), 0
    for match in _MARKUP.finditer(html):
        parser.add(html[position : match.start()])
        position = match.end()
        end_slash, tag, raw_attrs = match.group("end", "tag", "rest")
        if tag and not end_slash:
            attrs = {
                name.lower(): value.strip("\"'")
                for name, value in _ATTRIBUTE.findall(raw_attrs)
            }
            parser.enter(tag.lower(), attrs)
        if tag and (end_slash or raw_attrs == "/" or raw_attrs.endswith((" /", '"/'))):
            parser.leave(tag.lower())
    parser.add(html[position:])
    parser.end_line()
    return parser.lines


class _LineParser:
    def __init__(self) -> None:
        self.lines: list[Line] = []
        self.places = [ElementContext()]
        self.open_tags: Counter[str] = Counter()
        self.fragments: list[tuple[str, ElementContext]] = []
        self.regions = 0

    def enter(self, tag: str, attrs: dict[str, str]) -> None:
        if tag in BLOCK_TAGS:
            self.end_line()
            open_block = self.places[-1].block
            if open_block == "p" or (
                open_block == tag and tag in ("dd", "dt", "li", "td", "th")
            ):
                self.leave(open_block)
        if tag in VOID_TAGS:
            return
        parent = self.places[-1]
        # Some sites wrap the whole page in a form, or in an element named after its sidebar.
        is_main_content = tag == "main" or (
            tag == "article" and parent.furniture == "form"
        )
        boilerplate_tag = parent.furniture or (
            tag if _is_boilerplate(tag, attrs, parent) else ""
        )
        is_new_region = tag in REGION_TAGS and not parent.in_article
        self.regions += is_new_region
        self.open_tags[tag] += 1
        self.places.append(
            ElementContext(
                tag=tag,
                block=tag if tag in BLOCK_TAGS else parent.block,
                furniture="" if is_main_content else boilerplate_tag,
                linked=(parent.linked and tag not in PROSE_TAGS)
                or (tag == "a" and "href" in attrs),
                in_article=parent.in_article or tag == "article",
                region=self.regions if is_new_region else parent.region,
                path=(
                    hash((parent.path, tag, attrs.get("class")))
                    if is_new_region
                    else parent.path
                ),
            )
        )

    def leave(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_line()
        closed_tag = None
        while closed_tag != tag and self.open_tags[tag]:
            closed_tag = self.places.pop().tag
            self.open_tags[closed_tag] -= 1

    def add(self, data: str) -> None:
        if data and not self.places[-1].furniture:
            decoded = unescape(
                _OVERLONG_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", data)
            )
            self.fragments.append((decoded, self.places[-1]))

    def end_line(self) -> None:
        if words := "".join([data for data, _ in self.fragments]).split():
            link_words = "".join(
                [data for data, context in self.fragments if context.linked]
            ).split()
            text = " ".join(words)
            context = self.fragments[0][1]
            self.lines.append(
                Line(
                    text, len(text) - len(words) + 1, sum(map(len, link_words)), context
                )
            )
        self.fragments.clear()


def _is_boilerplate(tag: str, attrs: dict[str, str], parent: ElementContext) -> bool:
    """Return whether the element's tag or attributes mark it as boilerplate.

    A header inside an article is kept because it holds the title. A nested article is treated as a
    user comment.
    """
    if tag in BOILERPLATE_TAGS or tag == ("article" if parent.in_article else "header"):
        return True
    if not attrs or tag in ("body", "html"):
        return False
    if "hidden" in attrs or attrs.get("role") in BOILERPLATE_ROLES:
        return True
    for name in f"{attrs.get('class', '')} {attrs.get('id', '')}".split():
        parts = {part.lower() for part in _NAME_PARTS.findall(name)}
        if parts & BOILERPLATE_KEYWORDS and not parts & MODIFIER_WORDS:
            return True
        if parts - {"page", "site", "top"} == {"header"} and not parent.in_article:
            return True
    return bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
