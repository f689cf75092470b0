"""Per-page HTML selection, used inside Arrow batches by the extraction job.

Spark has no HTML parser (``xpath`` needs well-formed XML), so each page is
parsed once with the standard library's ``html.parser`` into a light tree.  The
selector subset is what listing pages need: tag, ``.class``, ``#id``,
``[attr]``, ``[attr=value]``, ``[attr*=value]`` and the descendant combinator.
Unclosed ``li``/``p``/``dt``/``dd``/table cells are closed the way browsers do,
and script bodies stay raw text.

The parse lists every element under its tag and its attribute names as it goes,
so a selector looks only at elements that can match its last step, and no
selector walks the page.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser
from urllib.parse import urljoin, urlsplit

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# A start tag of the key closes an open element of any listed tag (up to a boundary).
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
BLOCKS_CLOSING_P = {
    "address", "article", "aside", "blockquote", "div", "dl", "fieldset", "footer", "form", "h1", "h2", "h3",
    "h4", "h5", "h6", "header", "hr", "main", "nav", "ol", "p", "pre", "section", "table", "ul",
}


@dataclass(slots=True, eq=False)
class Node:
    tag: str
    attrs: dict[str, str]
    parent: Node | None = None
    children: list = field(default_factory=list)
    classes: frozenset[str] = frozenset()

    def text(self) -> str:
        """All descendant text, tags removed."""
        return "".join(_ordered_text(self))

    def own_text(self) -> list[str]:
        """Direct text children only."""
        return [c for c in self.children if isinstance(c, str)]


def _ordered_text(node: Node) -> list[str]:
    out: list[str] = []
    stack: list = [node]
    while stack:
        item = stack.pop()
        if isinstance(item, str):
            out.append(item)
        else:
            stack.extend(reversed(item.children))
    return out


@dataclass
class Page:
    """The elements of a page in document order: all, by tag and by attribute name.

    ``error`` says why the page could not be read to its end; the lists then hold what came before.
    """

    elements: list[Node] = field(default_factory=list)
    by_tag: dict[str, list[Node]] = field(default_factory=lambda: defaultdict(list))
    by_attr: dict[str, list[Node]] = field(default_factory=lambda: defaultdict(list))
    error: str | None = None

    def add(self, node: Node) -> None:
        self.elements.append(node)
        self.by_tag[node.tag].append(node)
        for name in node.attrs:
            self.by_attr[name].append(node)

    def release(self) -> None:
        """Let the tree go. Elements and their parents hold each other, so without this many read pages pile up in memory."""
        for node in self.elements:
            node.parent = None


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.page = Page()
        self.stack = [Node("#document", {})]

    def _open(self, tag: str) -> None:
        rule = IMPLIED_END.get(tag)
        if rule:
            closes, boundary = rule
            for i in range(len(self.stack) - 1, 0, -1):
                t = self.stack[i].tag
                if t in boundary:
                    break
                if t in closes:
                    del self.stack[i:]
                    break
        if tag in BLOCKS_CLOSING_P:
            for i in range(len(self.stack) - 1, 0, -1):
                t = self.stack[i].tag
                if t == "p":
                    del self.stack[i:]
                    break
                if t in BLOCKS_CLOSING_P or t in {"li", "td", "th", "dd", "dt"}:
                    break

    def _add(self, tag: str, attrs) -> Node:
        self._open(tag)
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.stack[-1])
        if "class" in node.attrs:
            node.classes = frozenset(node.attrs["class"].split())
        self.stack[-1].children.append(node)
        self.page.add(node)
        return node

    def handle_starttag(self, tag, attrs):
        node = self._add(tag, attrs)
        if tag not in VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self._add(tag, attrs)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse(html: str | None) -> Page:
    builder = _TreeBuilder()
    if html:
        try:
            builder.feed(html)
            builder.close()
        except (AssertionError, ValueError) as broken:
            builder.page.error = str(broken) or type(broken).__name__
    return builder.page


_STEP = re.compile(r"([a-zA-Z0-9_-]+|\*)?((?:[.#][\w-]+|\[[^\]]+\])*)")
_PART = re.compile(r"([.#])([\w-]+)|\[\s*([\w:-]+)\s*(?:([*^$]?=)\s*[\"']?([^\"'\]]*)[\"']?)?\s*\]")


@dataclass(frozen=True)
class Step:
    tag: str | None
    classes: frozenset[str]
    ident: str | None
    attrs: tuple[tuple[str, str | None, str | None], ...]

    def matches(self, node: Node) -> bool:
        if self.tag and self.tag != "*" and node.tag != self.tag:
            return False
        if self.ident is not None and node.attrs.get("id") != self.ident:
            return False
        if not self.classes <= node.classes:
            return False
        for name, op, value in self.attrs:
            if name not in node.attrs:
                return False
            actual = node.attrs[name]
            if op == "=" and actual != value:
                return False
            if op == "*=" and value not in actual:
                return False
            if op == "^=" and not actual.startswith(value):
                return False
            if op == "$=" and not actual.endswith(value):
                return False
        return True


def compile_selector(selector: str) -> list[Step]:
    steps = []
    for token in selector.split():
        m = _STEP.fullmatch(token)
        if not m:
            raise ValueError(f"unsupported selector step: {token!r}")
        classes, ident, attrs = [], None, []
        for part in _PART.finditer(m.group(2) or ""):
            if part.group(1) == ".":
                classes.append(part.group(2))
            elif part.group(1) == "#":
                ident = part.group(2)
            else:
                attrs.append((part.group(3), part.group(4), part.group(5)))
        steps.append(Step(m.group(1), frozenset(classes), ident, tuple(attrs)))
    return steps


def _candidates(page: Page, step: Step) -> list[Node]:
    """The shortest list at hand that holds every element the step can match."""
    names = [name for name, _, _ in step.attrs]
    names += ["class"] * bool(step.classes) + ["id"] * (step.ident is not None)
    lists = [page.by_attr.get(name, []) for name in names]
    if step.tag and step.tag != "*":
        lists.append(page.by_tag.get(step.tag, []))
    return min(lists, key=len, default=page.elements)


def _under(node: Node, outer: list[Step], top: Node | None) -> bool:
    """Whether elements around ``node``, inside ``top`` if given, match the outer steps in their order."""
    left = len(outer)
    around = node.parent
    while around is not None and around is not top:
        if left and outer[left - 1].matches(around):
            left -= 1
        around = around.parent
    return left == 0 and around is top


def select(page: Page, steps: list[Step], top: Node | None = None) -> list[Node]:
    """Elements matching the descendant chain, in document order, each once; only those inside ``top`` if given."""
    *outer, last = steps
    return [n for n in _candidates(page, last) if last.matches(n) and ((not outer and top is None) or _under(n, outer, top))]


@dataclass(frozen=True)
class FieldSpec:
    """What one output field takes from a page.

    ``selectors`` are tried in order; with ``first_hit`` the first selector
    giving a non-empty result wins, otherwise the results of all are joined.
    ``take`` is ``text`` (all descendant text), ``own`` (direct text nodes),
    ``attr:<name>`` or ``count``.  ``resolve`` joins attribute values with the
    page URL.  ``contains`` keeps only values holding that text.  With
    ``inside_first`` only the first element that the selector's first step
    matches is searched.
    """

    selectors: tuple[str, ...]
    take: str = "text"
    first_hit: bool = True
    resolve: bool = False
    contains: str | None = None
    limit: int | None = None
    inside_first: bool = False


_ABSOLUTE = re.compile(r"[a-zA-Z][a-zA-Z0-9+.-]*://")


def _absolute(page_url: str, href: str) -> str | None:
    """The absolute form of a link, or None for one that is no URL at all; an absolute link stays as it is written."""
    try:
        if _ABSOLUTE.match(href) and urlsplit(href):
            return href
        return urljoin(page_url, href)
    except ValueError:
        return None


def run_field(page: Page, spec: FieldSpec, compiled: list[list[Step]], page_url: str | None) -> list[str]:
    results: list[str] = []
    for steps in compiled:
        values: list[str] = []
        if spec.inside_first:
            nodes = [n for outer in select(page, steps[:1])[:1] for n in select(page, steps[1:], outer)]
        else:
            nodes = select(page, steps)
        for node in nodes:
            if spec.take == "text":
                values.append(node.text())
            elif spec.take == "own":
                values.extend(node.own_text())
            elif spec.take.startswith("attr:"):
                name = spec.take[5:]
                if name in node.attrs:
                    values.append(node.attrs[name])
            else:
                raise ValueError(f"unknown take: {spec.take}")
        if spec.contains is not None:
            values = [v for v in values if spec.contains in v]
        if spec.resolve and page_url:
            values = [link for v in values if (link := _absolute(page_url, v)) is not None]
        if spec.first_hit:
            results = [v for v in values if v.strip()]
            if results:
                break
        else:
            results.extend(values)
    if spec.limit is not None:
        results = results[: spec.limit]
    return results


def extract_page(html: str | None, url: str | None, specs: dict[str, FieldSpec], compiled: dict) -> tuple[dict, str | None]:
    """Every field's values, and why the page could not be read to its end; such a page gives no values."""
    page = parse(html)
    try:
        if page.error:
            return {name: [] for name in specs}, page.error
        return {name: run_field(page, spec, compiled[name], url) for name, spec in specs.items()}, None
    finally:
        page.release()
