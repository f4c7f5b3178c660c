"""Convert HTML to lines of text, with blank lines marking layout boundaries.

Pages are often minified, so lines are split on block elements rather than on newlines in the source.
"""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Landmark levels, ordered by how strongly the markup indicates main content.
UNMARKED, MAIN, ARTICLE = range(3)

# HTML element categories.
_RAW_TEXT_TAGS = "script|style|title|textarea|iframe|noembed|noframes"
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = set(
    "article aside body center dialog div footer form header main menu nav section".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | set(
    """address blockquote caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre
    summary table tbody td tfoot th thead tr ul""".split()
)
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Tags, and keywords in class, id and role attributes, that indicate boilerplate.
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer menu nav noscript object select svg template video".split()
)
_BOILERPLATE_WORDS = set(
    """ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog footer gdpr masthead menu menubar modal nav
    navbar navigation newsletter notice pagination popup promo related replies share sidebar social sponsor
    sponsored subscribe toolbar""".split()
)
# Keywords indicating that a class describes the page rather than the element itself, e.g. "has-sidebar".
_MODIFIER_WORDS = set("category has no tag with without".split())

_MARKUP_PATTERN = re.compile(
    rf"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <({_RAW_TEXT_TAGS})(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
    | <(?P<closing>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    | <[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


class Line(NamedTuple):
    text: str
    # Number of characters outside links.
    weight: int
    landmark: int
    blank_lines_before: int


class _Element(NamedTuple):
    name: str = ""
    # The innermost block element (possibly this one) and the block nesting depth.
    block: str = ""
    depth: int = 0
    landmark: int = UNMARKED
    in_link: bool = False
    in_form: bool = False
    is_furniture: bool = False


def extract_lines(html: str) -> list[Line]:
    """Return one line per text block, with character references decoded and whitespace collapsed.

    Scripts, styles, comments, hidden elements and anything marked up as boilerplate are dropped.
    """
    extractor = _LineExtractor()
    position = int(html.startswith("\N{BYTE ORDER MARK}"))
    for markup in _MARKUP_PATTERN.finditer(html):
        if markup.start() > position:
            extractor.add_text(html[position : markup.start()])
        position = markup.end()
        closing, tag, attributes = markup.group("closing", "name", "attributes")
        if closing:
            extractor.close(tag.lower())
        elif tag:
            extractor.open(tag.lower(), attributes)
    extractor.add_text(html[position:])
    extractor.end_line()
    return extractor.lines


class _LineExtractor:
    def __init__(self):
        self.lines: list[Line] = []
        self._stack = [_Element()]
        self._open_names = Counter()
        self._parts: list[str] = []
        self._linked = self._layout_tags = self._last_depth = 0
        self._after_break = False

    def add_text(self, raw: str) -> None:
        current = self._stack[-1]
        if current.is_furniture or current.in_form:
            return
        text = (
            unescape(_OVERLONG_CHARREF_PATTERN.sub(r"&#\1", raw)) if "&" in raw else raw
        )
        self._parts.append(text)
        self._linked += len(text) if current.in_link else 0
        self._after_break &= text.isspace()

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            # A single <br> counts as whitespace; two in a row start a new paragraph.
            if self._after_break:
                self.end_line()
            self.add_text(" ")
            self._after_break = True
        elif tag in _BLOCK_TAGS:
            while tag in _IMPLICITLY_CLOSED_BY.get(self._stack[-1].block, ()):
                self.close(self._stack[-1].block)
            self.end_line()
        if tag not in _VOID_TAGS and not (tag == "svg" and attributes.endswith("/")):
            self._stack.append(
                element := _open_element(self._stack[-1], tag, attributes)
            )
            self._open_names[tag] += 1
            self._layout_tags += tag in _CONTAINER_TAGS and not element.is_furniture

    def close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        target_count = self._open_names[tag] - 1
        while self._open_names[tag] > target_count >= 0:
            element = self._stack[-1]
            if element.name in _BLOCK_TAGS:
                self.end_line()
            self._stack.pop()
            self._open_names[element.name] -= 1
            self._layout_tags += (
                element.name in _CONTAINER_TAGS and not element.is_furniture
            )

    def end_line(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            current = self._stack[-1]
            blank_lines = self._layout_tags and self._layout_tags + abs(
                current.depth - self._last_depth
            )
            # Lines with high link density get zero weight, since the text between menu links is not prose.
            weight = len(text) - self._linked if self._linked < 0.6 * len(text) else 0
            self.lines.append(Line(text, weight, current.landmark, blank_lines))
            self._layout_tags, self._last_depth = 0, current.depth
        self._parts, self._linked, self._after_break = [], 0, False


def _open_element(parent: _Element, tag: str, attributes: str) -> _Element:
    """Build the element for a start tag, inheriting context from its parent."""
    attrs = (
        {
            key.lower(): "".join(value)
            for key, *value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        if attributes
        else {}
    )
    role = attrs.get("role", tag)
    own_landmark = (
        ARTICLE
        if role == "article" or attrs.get("itemprop") == "articleBody"
        else int(role == "main")
    )
    if own_landmark == MAIN or tag in ("html", "body"):
        is_boilerplate = False
    else:
        is_boilerplate = parent.is_furniture or _is_boilerplate(
            tag, attrs, parent.landmark
        )
    return _Element(
        tag,
        tag if tag in _BLOCK_TAGS else parent.block,
        parent.depth + (tag in _BLOCK_TAGS),
        max(parent.landmark, own_landmark),
        parent.in_link or tag == "a" and "href" in attrs,
        # A landmark resets the form flag because some sites wrap the whole page in a form.
        tag == "form" or parent.in_form and not own_landmark,
        is_boilerplate,
    )


def _is_boilerplate(tag: str, attrs: dict[str, str], landmark: int) -> bool:
    words = {tag} & {"header"}
    if attrs:
        if (
            "hidden" in attrs
            or attrs.get("aria-hidden") == "true"
            or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
        ):
            return True
        # Only check ids on structural elements: heading and paragraph ids are often generated from their text.
        element_id = (
            attrs.get("id", "")
            if tag in _CONTAINER_TAGS or tag in ("ul", "ol", "table", "td")
            else ""
        )
        for (
            label
        ) in f"{attrs.get('class', '')} {attrs.get('role', '')} {element_id}".split():
            label_words = {word.lower() for word in _WORD_PATTERN.findall(label)}
            words |= label_words if label_words.isdisjoint(_MODIFIER_WORDS) else set()
    # Keep headers inside a landmark, since they contain the article title.
    return (
        tag in _BOILERPLATE_TAGS
        or bool(words & _BOILERPLATE_WORDS)
        or "header" in words
        and not landmark
    )
