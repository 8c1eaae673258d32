"""A small element tree over the standard library's ``html.parser``.

Payload parsers run it inside ``mapInPandas`` tasks to pull raw text out of
landed pages; all interpretation of that text (regular expressions, casts,
flags) then happens in Spark column expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from html.parser import HTMLParser

VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source",
             "track", "wbr"}


#: For a start tag: the open elements that it ends, and those beyond which it ends none.
IMPLIED_END = {
    "p": (("p",), ("div", "td", "th", "li", "table", "article", "section", "body")),
    "li": (("li",), ("ul", "ol")),
    "option": (("option",), ("select",)),
    "td": (("td", "th"), ("tr", "table")),
    "th": (("td", "th"), ("tr", "table")),
    "tr": (("tr",), ("table",)),
}


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict[str, str], parent: Node | None):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Node | str] = []
        self.parent = parent

    @property
    def classes(self) -> set[str]:
        return set((self.attrs.get("class") or "").split())

    def is_(self, tag: str | None = None, *classes: str) -> bool:
        return (tag is None or self.tag == tag) and set(classes) <= self.classes

    def descendants(self) -> Iterator[Node]:
        return (node for node in self._walk() if isinstance(node, Node))

    def _walk(self) -> Iterator[Node | str]:
        """Everything below this element in document order, however deep."""
        open_ = [iter(self.children)]
        while open_:
            child = next(open_[-1], None)
            if child is None:
                open_.pop()
                continue
            yield child
            if isinstance(child, Node):
                open_.append(iter(child.children))

    def select(self, pred: Callable[[Node], bool]) -> list[Node]:
        return [n for n in self.descendants() if pred(n)]

    def select_one(self, pred: Callable[[Node], bool]) -> Node | None:
        return next((n for n in self.descendants() if pred(n)), None)

    def strings(self) -> Iterator[str]:
        return (text for text in self._walk() if isinstance(text, str))

    def text(self, sep: str = "") -> str:
        """Text nodes, each stripped, empty ones dropped, joined with ``sep``."""
        return sep.join(s.strip() for s in self.strings() if s.strip())

    def following_text(self) -> str:
        """The text node right after this element among its siblings, if any."""
        if self.parent is None:
            return ""
        sib = self.parent.children
        i = next(k for k, c in enumerate(sib) if c is self)
        return sib[i + 1] if i + 1 < len(sib) and isinstance(sib[i + 1], str) else ""


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {}, None)
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        self._close_implied(tag)
        node = Node(tag, {k: (v or "") for k, v in attrs}, self.stack[-1])
        self.stack[-1].children.append(node)
        if tag not in VOID_TAGS:
            self.stack.append(node)

    def _close_implied(self, tag: str) -> None:
        """End the open elements whose end tag may be left out before ``tag``."""
        ended, scope = IMPLIED_END.get(tag, ((), ()))
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag in ended:
                del self.stack[i:]
                return
            if self.stack[i].tag in scope:
                return

    def handle_startendtag(self, tag, attrs):
        self.stack[-1].children.append(Node(tag, {k: (v or "") for k, v in attrs}, self.stack[-1]))

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse(html: str | None) -> Node:
    b = _Builder()
    try:
        b.feed(html or "")
        b.close()
    except AssertionError:  # a page that breaks the tokenizer keeps what was read so far
        pass
    return b.root


def first_of(root: Node, *preds: Callable[[Node], bool]) -> Node | None:
    """The first element in document order that satisfies any predicate."""
    return root.select_one(lambda n: any(p(n) for p in preds))


def all_of(root: Node, *preds: Callable[[Node], bool]) -> list[Node]:
    return root.select(lambda n: any(p(n) for p in preds))
