"""Turn captured HTML into well-formed XML that Spark's ``xpath`` functions accept.

Spark evaluates XPath 1.0 natively, but only over XML: it fails on unclosed tags,
HTML entities and stray end tags. ``repair_html`` rebuilds the document tree the
way an HTML5 parser would for the markup news sites use (implied end tags for
``p``/``li``/``dd``/``dt``, void elements, raw-text ``script``/``style``,
re-opened formatting elements, implied ``html``/``head``/``body``) and writes it
back as XML.

Text is escaped so that ``<`` and ``>`` only ever appear as markup, and the only
entities written into text are ``&amp;``, ``&lt;``, ``&gt;`` and ``&#13;``;
``select.text_nodes`` relies on this to read text nodes without parsing.

Every element is stamped with a fixed-width ``_p="start,length"`` attribute:
the offset and length of the element inside the returned text, in UTF-8 bytes.
``fragments`` uses it to cut matched elements out of a page in one step each,
so card fields can be selected from a small fragment instead of re-parsing the
whole page for every field.

This is a per-row helper over the standard library's tokenizer; all selection
happens in the JVM through ``xpath``.
"""

from __future__ import annotations

import re
from html import unescape
from html.parser import HTMLParser

POS_ATTR = "_p"
POS_WIDTH = 10
# An opening tag: name, start, length and attributes.
_OPENING = f'<%s {POS_ATTR}="%0{POS_WIDTH}d,%0{POS_WIDTH}d"%s>'
_OPENING_SIZE = len(_OPENING % ("", 0, 0, ""))

VOID = frozenset(
    "area base basefont bgsound br col embed hr img input keygen link meta param source track wbr".split()
)
HEAD_ONLY = frozenset("base basefont bgsound link meta noframes script style template title noscript".split())
CLOSES_P = frozenset(
    """address article aside blockquote center details dialog dir div dl fieldset figcaption figure
    footer form header hgroup hr main menu nav ol p pre listing search section summary table ul xmp
    h1 h2 h3 h4 h5 h6 plaintext""".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
FORMATTING = frozenset("a b big code em font i nobr s small strike strong tt u".split())
IMPLIED_END = frozenset("dd dt li optgroup option p rb rp rt rtc".split())
SCOPE_BOUNDARY = frozenset("applet caption html table td th marquee object template".split())
SPECIAL = frozenset(
    """address applet area article aside base basefont bgsound blockquote body br button caption center
    col colgroup dd details dir div dl dt embed fieldset figcaption figure footer form frame frameset
    h1 h2 h3 h4 h5 h6 head header hgroup hr html iframe img input keygen li link listing main marquee
    menu meta nav noembed noframes noscript object ol p param plaintext pre script search section select
    source style summary table tbody td template textarea tfoot th thead title tr track ul wbr xmp""".split()
)
MARKER_TAGS = frozenset("applet object marquee template td th caption".split())

_NAME_OK = re.compile(r"^[A-Za-z_][A-Za-z0-9_.\-]*$")
_NAME_BAD = re.compile(r"[^A-Za-z0-9_.\-]")
# Characters XML 1.0 does not allow in a document.
_XML_BAD = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff\ud800-\udfff]")
_TEXT_ESC = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}
_ATTR_ESC = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "\r": "&#13;", "\n": "&#10;", "\t": "&#9;"}
_TEXT_RE = re.compile("[&<>\r]")
_TEXT_ODD = re.compile("[&<>\r\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff\ud800-\udfff]")
_ATTR_RE = re.compile('[&<>"\r\n\t]')
# A tag written as nearly all are (values in double quotes, no slash) and the text up to the next one.
# Others are left to the standard parser.
_PLAIN = re.compile(
    r'<(?:/([a-zA-Z][a-zA-Z0-9]*)|([a-zA-Z][a-zA-Z0-9]*(?:[ \n\t]+[a-zA-Z_][a-zA-Z0-9_.\-]*="[^"]*")*)[ \n\t]*)>([^<]*+)(?=<)'
)
_PLAIN_ATTR = re.compile(r'([a-zA-Z_][a-zA-Z0-9_.\-]*)="([^"]*)"')
# Start tags read before, by their source. Long ones seldom come again.
_TAGS: dict[str, tuple[str, str]] = {}
_TAGS_KEPT, _TAG_LENGTH = 4096, 200


class _Comment:
    __slots__ = ()


_COMMENT = _Comment()


class _Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: str):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent: _Element | None = None

    def append(self, child) -> None:
        """Make ``child`` the last child; an element leaves the place it had."""
        if isinstance(child, _Element):
            if child.parent is not None:
                child.parent.children = [x for x in child.parent.children if x is not child]
            child.parent = self
        self.children.append(child)


def _xml_name(tag: str) -> str:
    """A tag's name as XML allows it; ``o:p`` becomes ``o_p``, which no path takes for a ``p``."""
    return _NAME_BAD.sub("_", tag)


def _written(attrs) -> str:
    """Attributes as they stand in the XML, each name once, with a space before each."""
    seen = set()
    out = []
    for name, value in attrs:
        if name in seen or name == POS_ATTR or name == "xmlns" or not _NAME_OK.match(name):
            continue
        seen.add(name)
        value = _ATTR_RE.sub(lambda m: _ATTR_ESC[m.group()], _XML_BAD.sub("", value or ""))
        out.append(f' {name}="{value}"')
    return "".join(out)


def _plain_tag(source: str) -> tuple[str, str]:
    """Name and written attributes of a plain start tag, given without its brackets."""
    found = _TAGS.get(source)
    if found is None:
        tag = re.match("[a-zA-Z0-9]+", source).group().lower()
        found = tag, _written([(name.lower(), unescape(value)) for name, value in _PLAIN_ATTR.findall(source)])
        if len(source) <= _TAG_LENGTH:
            if len(_TAGS) >= _TAGS_KEPT:
                _TAGS.clear()
            _TAGS[source] = found
    return found


class _TreeBuilder(HTMLParser):
    """Builds an element tree from tokenizer events using HTML5 tree rules."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Element("html", "")
        self.head: _Element | None = None
        self.body: _Element | None = None
        self.stack: list[_Element] = [self.root]
        self.active: list = []  # active formatting elements; None is a marker
        self.after_head = False

    # -- tree helpers -------------------------------------------------
    def _current(self) -> _Element:
        return self.stack[-1]

    def _append_text(self, text: str) -> None:
        children = self._current().children
        if children and isinstance(children[-1], str):
            children[-1] += text
        else:
            children.append(text)

    def _ensure_body(self) -> None:
        if self.body is None:
            while len(self.stack) > 1:
                self.stack.pop()
            self.body = _Element("body", "")
            self.root.children.append(self.body)
            self.stack.append(self.body)

    def _insert(self, tag: str, attrs: str) -> _Element:
        el = _Element(tag, attrs)
        el.parent = self.stack[-1]
        el.parent.children.append(el)
        self.stack.append(el)
        return el

    def _in_scope(self, tags, extra=frozenset()) -> bool:
        for el in reversed(self.stack):
            if el.tag in tags:
                return True
            if el.tag in SCOPE_BOUNDARY or el.tag in extra:
                return False
        return False

    def _generate_implied(self, exclude: str | None = None) -> None:
        while self._current().tag in IMPLIED_END and self._current().tag != exclude and len(self.stack) > 2:
            self.stack.pop()

    def _pop_until(self, tags) -> None:
        while len(self.stack) > 2:
            el = self.stack.pop()
            if el.tag in tags:
                return

    def _close_p(self) -> None:
        if self._in_scope({"p"}, {"button"}):
            self._generate_implied("p")
            self._pop_until({"p"})

    def _reconstruct(self) -> None:
        if not self.active:
            return
        entry = self.active[-1]
        if entry is None or entry in self.stack:
            return
        i = len(self.active) - 1
        while i > 0:
            prev = self.active[i - 1]
            if prev is None or prev in self.stack:
                break
            i -= 1
        for j in range(i, len(self.active)):
            old = self.active[j]
            self.active[j] = self._insert(old.tag, old.attrs)

    def _remove_active(self, el) -> None:
        for j in range(len(self.active) - 1, -1, -1):
            if self.active[j] is el:
                del self.active[j]
                return

    def _find_active(self, tag: str):
        for j in range(len(self.active) - 1, -1, -1):
            entry = self.active[j]
            if entry is None:
                return None
            if entry.tag == tag:
                return entry
        return None

    def _end_formatting(self, tag: str) -> None:
        """Close a formatting element as the HTML standard's adoption rule does.

        If a block was opened inside it and is still open, the block is moved out and keeps a
        copy of the element around what it holds so far.
        """
        for _ in range(8):
            el = self._find_active(tag)
            if el is None:
                self._end_other(tag)
                return
            if el not in self.stack:
                self._remove_active(el)
                return
            if not self._in_scope({tag}):
                return
            place = self.stack.index(el)
            block = next((x for x in self.stack[place + 1 :] if x.tag in SPECIAL), None)
            if block is None:
                del self.stack[place:]
                self._remove_active(el)
                return
            self._adopt(el, place, block)

    def _adopt(self, el: _Element, place: int, block: _Element) -> None:
        """Move ``block`` out of ``el``, with copies of the formatting elements between the two."""
        above = self.stack[place - 1]
        mark, moved = self.active.index(el), block
        between = self.stack[place + 1 : self.stack.index(block)]
        for distance, node in enumerate(reversed(between), 1):
            if distance > 3:
                self._remove_active(node)
            if node not in self.active:
                self.stack.remove(node)
                continue
            copy = _Element(node.tag, node.attrs)
            self.active[self.active.index(node)] = copy
            self.stack[self.stack.index(node)] = copy
            if moved is block:
                mark = self.active.index(copy) + 1
            copy.append(moved)
            moved = copy
        above.append(moved)
        copy = _Element(el.tag, el.attrs)
        for child in list(block.children):
            copy.append(child)
        block.children = []
        block.append(copy)
        self.active.insert(mark, copy)
        self._remove_active(el)
        self.stack.remove(el)
        self.stack.insert(self.stack.index(block) + 1, copy)

    def _end_other(self, tag: str) -> None:
        for idx in range(len(self.stack) - 1, 1, -1):
            el = self.stack[idx]
            if el.tag == tag:
                self._generate_implied(tag)
                while len(self.stack) > idx:
                    self.stack.pop()
                return
            if el.tag in SPECIAL:
                return

    # -- tokenizer ----------------------------------------------------
    def updatepos(self, i, j):
        """Lines are not counted: nothing here reports where a tag stands."""
        return j

    def _plain_run(self, i: int) -> int:
        """Read plain tags and the text after each from ``i`` on; returns where other markup begins."""
        source = self.rawdata
        while (piece := _PLAIN.match(source, i)) is not None:
            end, start, text = piece.groups()
            if end is not None:
                self.handle_endtag(end.lower())
            else:
                tag, attrs = _plain_tag(start)
                self._open(tag, attrs)
                if tag in self.CDATA_CONTENT_ELEMENTS:
                    self.set_cdata_mode(tag)
                    return piece.start(3)
            if text:
                self.handle_data(unescape(text))
            i = piece.end()
        return i

    def parse_starttag(self, i):
        reached = self._plain_run(i)
        return reached if reached > i else super().parse_starttag(i)

    def parse_endtag(self, i):
        reached = self._plain_run(i) if self.cdata_elem is None else i
        return reached if reached > i else super().parse_endtag(i)

    # -- tokenizer events ---------------------------------------------
    def handle_starttag(self, tag, attrs):
        self._open(_xml_name(tag), _written(attrs))

    def _open(self, tag: str, attrs: str) -> None:
        if tag == "html":
            return
        if self.body is None:
            if tag == "head" and self.head is None:
                self.head = _Element("head", attrs)
                self.root.children.append(self.head)
                self.stack.append(self.head)
                return
            if tag in HEAD_ONLY and not self.after_head:
                if self.head is None:
                    self.head = _Element("head", "")
                    self.root.children.append(self.head)
                    self.stack.append(self.head)
                self._insert(tag, attrs)
                if tag in VOID:
                    self.stack.pop()
                return
            if tag == "body":
                self._ensure_body()
                self.body.attrs = attrs
                return
            self._ensure_body()
        elif tag in ("body", "head"):
            return
        if tag in HEADINGS:
            self._close_p()
            if self._current().tag in HEADINGS:
                self.stack.pop()
            self._insert(tag, attrs)
        elif tag == "li" or tag in ("dd", "dt"):
            names = {"li"} if tag == "li" else {"dd", "dt"}
            for idx in range(len(self.stack) - 1, 1, -1):
                el = self.stack[idx]
                if el.tag in names:
                    self._generate_implied(el.tag)
                    while len(self.stack) > idx:
                        self.stack.pop()
                    break
                if el.tag in SPECIAL and el.tag not in ("address", "div", "p"):
                    break
            self._close_p()
            self._insert(tag, attrs)
        elif tag in CLOSES_P:
            self._close_p()
            self._insert(tag, attrs)
            if tag == "hr":
                self.stack.pop()
        elif tag in FORMATTING:
            if tag == "a":
                prior = self._find_active("a")
                if prior is not None:
                    self._end_formatting("a")
                    self._remove_active(prior)
                    if prior in self.stack:
                        self.stack.remove(prior)
            self._reconstruct()
            el = self._insert(tag, attrs)
            self.active.append(el)
        elif tag in VOID:
            self._reconstruct()
            self._insert(tag, attrs)
            self.stack.pop()
        else:
            if tag not in ("script", "style"):
                self._reconstruct()
            self._insert(tag, attrs)
            if tag in MARKER_TAGS:
                self.active.append(None)

    def handle_startendtag(self, tag, attrs):
        """``<div/>`` opens an element like ``<div>``; only drawings and formulas have empty tags."""
        self.handle_starttag(tag, attrs)
        if tag in self.CDATA_CONTENT_ELEMENTS:
            self.set_cdata_mode(tag)
        if any(el.tag in ("svg", "math") for el in self.stack) and self._current().tag == _xml_name(tag):
            self.stack.pop()

    def handle_endtag(self, tag):
        if not (tag.isascii() and tag.isalnum()):
            tag = _xml_name(tag)
        if tag in ("html", "body"):
            return
        if tag == "head":
            if self.body is None and self.head is not None and self._current() is self.head:
                self.stack.pop()
            self.after_head = True
            return
        if self.body is None:
            if self.head is not None and self._current() is not self.root and self._current().tag == tag:
                self.stack.pop()
                return
            if tag not in ("br", "p"):
                return
            self._ensure_body()
        if tag == "br":
            self.handle_starttag("br", [])
        elif tag == "p":
            if not self._in_scope({"p"}, {"button"}):
                self._insert("p", "")
            self._generate_implied("p")
            self._pop_until({"p"})
        elif tag == "li":
            if self._in_scope({"li"}, {"ol", "ul"}):
                self._generate_implied("li")
                self._pop_until({"li"})
        elif tag in ("dd", "dt"):
            if self._in_scope({tag}):
                self._generate_implied(tag)
                self._pop_until({tag})
        elif tag in HEADINGS:
            if self._in_scope(HEADINGS):
                self._generate_implied()
                self._pop_until(HEADINGS)
        elif tag in FORMATTING:
            self._end_formatting(tag)
        elif tag in SPECIAL:
            if self._in_scope({tag}):
                self._generate_implied()
                while len(self.stack) > 2:
                    el = self.stack.pop()
                    if el.tag == tag:
                        break
                if tag in MARKER_TAGS:
                    while self.active and self.active[-1] is not None:
                        self.active.pop()
                    if self.active:
                        self.active.pop()
        else:
            self._end_other(tag)

    def handle_data(self, data):
        if not data:
            return
        cur = self._current()
        if cur.tag in ("script", "style", "title", "textarea"):
            self._append_text(data)
            return
        if self.body is None:
            if not data.strip(" \t\n\f"):
                if self.head is not None and cur is self.head:
                    self._append_text(data)
                return
            stripped = data.lstrip(" \t\n\f")
            self._ensure_body()
            data = stripped
        self._reconstruct()
        self._append_text(data)

    def handle_comment(self, data):
        if self.body is None and self.head is None:
            return
        self._current().children.append(_COMMENT)

    def handle_pi(self, data):
        self.handle_comment(data)

    def unknown_decl(self, data):
        self.handle_comment(data)


def _size(text: str) -> int:
    return len(text) if text.isascii() else len(text.encode())


def _escaped(text: str) -> str:
    """Text as it stands in the XML."""
    return _TEXT_RE.sub(lambda m: _TEXT_ESC[m.group()], _XML_BAD.sub("", text)) if _TEXT_ODD.search(text) else text


def _serialize(root: _Element) -> str:
    """The tree as XML. It is taken apart on the way, so that its memory is free at once."""
    out: list[str] = []
    size = 0
    # Work items: an element to open, (element, piece index, start offset) to close, or a leaf.
    work: list = [root]
    while work:
        item = work.pop()
        kind = type(item)
        if kind is _Element:
            tag, attrs, children = item.tag, item.attrs, item.children
            opening = _OPENING_SIZE + len(tag) + _size(attrs)
            item.parent = item.children = None
            if not children or (len(children) == 1 and type(children[0]) is str):
                text = _escaped(children[0]) if children else ""
                length = opening + _size(text) + len(tag) + 3
                out.append(f"{_OPENING % (tag, size, length, attrs)}{text}</{tag}>")
                size += length
            else:
                work.append((item, len(out), size))
                children.reverse()
                work.extend(children)
                out.append("")
                size += opening
        elif kind is str:
            text = _escaped(item)
            out.append(text)
            size += _size(text)
        elif kind is tuple:
            el, index, start = item
            out.append(f"</{el.tag}>")
            size += len(el.tag) + 3
            out[index] = _OPENING % (el.tag, start, size - start, el.attrs)
        else:
            out.append("<!---->")
            size += 7
    return "".join(out)


def repair_html(html: str | None) -> str | None:
    """Parse one HTML document and return it as XML with position stamps.

    Newlines are normalised first (CR LF and lone CR become LF), as the HTML
    standard's input stream does; a CR written as a character reference is kept.
    """
    if html is None:
        return None
    builder = _TreeBuilder()
    builder.feed(html.replace("\r\n", "\n").replace("\r", "\n"))
    builder.close()
    if builder.body is None:
        builder._ensure_body()
    return _serialize(builder.root)
