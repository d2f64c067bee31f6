"""A lenient HTML tree for saved pages, built on the standard library parser.

Regexes cannot find where a nested ``div`` ends, so page structure comes from
this small tree. It is a per-row helper: Spark calls it from the UDFs of
``marquee.operators.pages`` and does all other work natively.

Leniency rules: end tags with no open match are ignored, a new ``p`` closes an
open ``p``, void elements never take children, script and style text stays a
text node, comments are dropped, and character references are decoded.

Nodes don't know their parent: without that cycle a page's tree is freed as soon
as it is read, so trees never pile up in a worker until the garbage collector runs.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

_VOID = frozenset({
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link",
    "meta", "param", "source", "track", "wbr",
})


class Node:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag, attrs):
        self.tag = tag
        self.attrs = attrs
        self.children = []

    def iter(self):
        """Element descendants in document order, self included."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            for child in reversed(node.children):
                if isinstance(child, Node):
                    stack.append(child)

    def find_all(self, pred):
        return [n for n in self.iter() if n is not self and pred(n)]

    def find(self, pred):
        for n in self.iter():
            if n is not self and pred(n):
                return n
        return None

    def strings(self):
        """Text nodes in document order."""
        out = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
                continue
            for child in reversed(node.children):
                stack.append(child)
        return out

    def text(self) -> str:
        return "".join(self.strings())

    def stripped_text(self) -> str:
        """Stripped text nodes joined with no separator."""
        return "".join(s.strip() for s in self.strings())

    def classes(self):
        return (self.attrs.get("class") or "").split()


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {})
        self.open = [self.root]  # the element being read, below all that hold it

    def _close(self, tag):
        """Close the innermost open element of this name, and all in it."""
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                del self.open[at:]
                break

    def _attrs(self, attrs):
        out = {}
        for k, v in attrs:
            if k not in out:
                out[k] = "" if v is None else v
        return out

    def handle_starttag(self, tag, attrs):
        if tag == "p":
            self._close("p")
        node = Node(tag, self._attrs(attrs))
        self.open[-1].children.append(node)
        if tag not in _VOID:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        self.open[-1].children.append(Node(tag, self._attrs(attrs)))

    def handle_endtag(self, tag):
        self._close(tag)

    def handle_data(self, data):
        if data:
            self.open[-1].children.append(data)


def parse(html: str) -> Node:
    b = _Builder()
    try:
        b.feed(html)
        b.close()
    except Exception:
        pass
    return b.root


# --- article pages ---------------------------------------------------------

_BODY_CLASS = re.compile(r"entry-content|post-content|article-content", re.I)
RANK_LINE = re.compile(r"^\d{1,2}\s*[.\-–]")


def anchors(root: Node) -> list:
    """``href`` of every anchor in document order."""
    return [n.attrs["href"] for n in root.iter() if n.tag == "a" and "href" in n.attrs]


def author_parts(root: Node):
    """(span author, meta author): stripped texts, None when absent."""
    span = root.find(lambda n: n.tag == "span" and "article-author" in n.classes())
    meta = root.find(lambda n: n.tag == "meta" and n.attrs.get("name") == "author")
    span_text = span.text().strip() if span is not None else None
    meta_text = meta.attrs.get("content", "").strip() if meta is not None else None
    return span_text, meta_text


def article_body(root: Node):
    """First div whose class matches a content class, else the first article."""
    body = root.find(lambda n: n.tag == "div" and _BODY_CLASS.search(n.attrs.get("class") or ""))
    if body is None:
        body = root.find(lambda n: n.tag == "article")
    return body


def body_lines(body: Node) -> list:
    """Every text node ends a line; lines are stripped."""
    text = "\n".join(body.strings())
    return [s.strip() for s in text.split("\n")]


def paragraphs(body: Node) -> list:
    """Per ``p`` of the body: text, its strong elements (text, holds an em), first em text."""
    out = []
    for p in body.find_all(lambda n: n.tag == "p"):
        strongs = [
            {"text": s.stripped_text(), "has_em": s.find(lambda n: n.tag == "em") is not None}
            for s in p.find_all(lambda n: n.tag == "strong")
        ]
        em = p.find(lambda n: n.tag == "em")
        out.append({
            "text": p.stripped_text(),
            "strongs": strongs,
            "em": em.stripped_text() if em is not None else None,
        })
    return out


def article_parts(html):
    """Author parts, body presence, body lines and paragraphs of one page."""
    if not html:
        return None
    root = parse(html)
    span_author, meta_author = author_parts(root)
    body = article_body(root)
    return {
        "span_author": span_author,
        "meta_author": meta_author,
        "has_body": body is not None,
        "lines": body_lines(body) if body is not None else [],
        "paragraphs": paragraphs(body) if body is not None else [],
    }


# --- grid pages ------------------------------------------------------------

def grid_parts(html):
    """Header labels and body rows of the first ``ngx-datatable`` of a page.

    Each row is a list of cells; a cell is (label text, strong text). The label
    text is that of the first ``datatable-body-cell-label`` element if any,
    else the cell's own, stripped.
    """
    if not html:
        return None
    root = parse(html)
    table = root.find(lambda n: n.tag == "ngx-datatable")
    if table is None:
        return {"has_grid": False, "headers": [], "rows": []}
    headers = [h.text().strip() for h in table.find_all(lambda n: n.tag == "datatable-header-cell")]
    rows = []
    for r in table.find_all(lambda n: n.tag == "datatable-body-row"):
        cells = []
        for c in r.find_all(lambda n: n.tag == "datatable-body-cell"):
            label = c.find(lambda n: "datatable-body-cell-label" in n.classes())
            text = (label if label is not None else c).text().strip()
            strong = c.find(lambda n: n.tag == "strong")
            cells.append({"text": text, "strong": strong.text().strip() if strong is not None else None})
        rows.append(cells)
    return {"has_grid": True, "headers": headers, "rows": rows}
