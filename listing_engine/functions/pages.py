"""One pass over each detail page's markup, as an Arrow UDF.

Spark has no HTML parser and its XPath functions fail on real pages (unclosed
tags, markup inside scripts).  This UDF runs the standard library's
``html.parser`` once per page and returns only what the extraction rules
need: the title, the headline price, the description fragments, the meta
description and, for every ``dt``, its label and the values of the ``dd``
elements that follow it.  Choosing fields by label and profile, and all
cleaning, stay in column expressions.

Script and style contents are raw text to the parser, so markup inside them
never becomes elements; comments are ignored; entities are decoded.
"""

from __future__ import annotations

import re
import sys
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

PAGE_FACTS = StructType([
    StructField("parsed", BooleanType()),
    StructField("title", StringType()),
    StructField("headline", StringType()),
    StructField("description_parts", ArrayType(StringType())),
    StructField("meta_description", StringType()),
    StructField("features", ArrayType(StructType([
        StructField("label", StringType()),
        StructField("span", StringType()),
        StructField("deep_span", StringType()),
        StructField("direct", StringType()),
    ]))),
])

# Elements without content, and elements an opening sibling closes implicitly.
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_SELF_CLOSING_SIBLINGS = {"dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "li": {"li"}, "p": {"p"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

# Tags as most pages write nearly all of theirs: lower case, values in double quotes, no entities in them.
_PLAIN_START = re.compile(r'<([a-z][a-z0-9]*)((?: [a-z][a-z0-9-]*="[^"&]*")*)>')
_PLAIN_END = re.compile(r"</([a-z][a-z0-9]*)>")
_PLAIN_ATTRIBUTE = re.compile(r' ([a-z][a-z0-9-]*)="([^"]*)"')
# Elements whose content may be raw text to the parser.
_RAW_TEXT = {"script", "style", "title", "textarea", "xmp", "iframe", "noembed", "noframes", "noscript", "plaintext"}


# Ship this module's code with the UDF, so executors need not install the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _Node:
    """An element: its tag, attributes and children; text children are plain strings.

    Nodes don't know their parent, so a tree holds no cycles and is freed as soon as
    its page has been read, not when the garbage collector comes round.
    """

    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag, attrs):
        self.tag = tag
        self.attrs = attrs
        self.children = []


class _TreeBuilder(HTMLParser):
    """A forgiving element tree; ``path`` leads from the root to the open element."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#root", {})
        self.path = [self.root]

    def updatepos(self, i, j):
        """Line numbers aren't needed, so lines aren't counted."""
        return j

    def parse_starttag(self, i):
        """Plain tags take one match; all others are left to the standard parser."""
        plain = _PLAIN_START.match(self.rawdata, i)
        if plain is None or plain[1] in _RAW_TEXT:
            return super().parse_starttag(i)
        self.handle_starttag(plain[1], _PLAIN_ATTRIBUTE.findall(plain[2]) if plain[2] else ())
        return plain.end()

    def parse_endtag(self, i):
        plain = _PLAIN_END.match(self.rawdata, i) if self.cdata_elem is None else None
        if plain is None:
            return super().parse_endtag(i)
        self.handle_endtag(plain[1])
        return plain.end()

    def handle_starttag(self, tag, attrs):
        path = self.path
        closes = _SELF_CLOSING_SIBLINGS.get(tag)
        if closes and path[-1].tag in closes:
            path.pop()
        node = _Node(tag, {k: (v or "") for k, v in attrs})
        path[-1].children.append(node)
        if tag not in _VOID:
            path.append(node)

    def handle_startendtag(self, tag, attrs):
        self.path[-1].children.append(_Node(tag, {k: (v or "") for k, v in attrs}))

    def handle_endtag(self, tag):
        path = self.path
        for depth in range(len(path) - 1, 0, -1):
            if path[depth].tag == tag:
                del path[depth:]
                break

    def handle_data(self, data):
        children = self.path[-1].children
        if children and isinstance(children[-1], str):
            children[-1] += data
        else:
            children.append(data)


def _elements(node):
    """All elements below ``node`` in document order."""
    stack = [c for c in reversed(node.children) if isinstance(c, _Node)]
    while stack:
        n = stack.pop()
        yield n
        stack.extend(c for c in reversed(n.children) if isinstance(c, _Node))


def _first_text(node):
    for c in node.children:
        if isinstance(c, str):
            return c
    return None


def _texts_below(node):
    """Text nodes of descendant elements in document order, without ``node``'s own text."""
    out, stack = [], [(c, False) for c in reversed(node.children)]
    while stack:
        child, below = stack.pop()
        if isinstance(child, _Node):
            stack.extend((c, True) for c in reversed(child.children))
        elif below:
            out.append(child)
    return out


def _first_span_text(elements):
    for el in elements:
        if el.tag == "span":
            text = _first_text(el)
            if text is not None:
                return text
    return None


def _dd_values(siblings):
    """For each element of ``siblings``, last first, the values of the ``dd`` elements after it.

    These are the first direct span text, the first span text at any depth and the first
    direct text.  One pass from the end serves all ``dt`` elements of a list.
    """
    span = deep = direct = None
    for el in reversed(siblings):
        yield span, deep, direct
        if el.tag == "dd":
            own = _first_span_text(c for c in el.children if isinstance(c, _Node))
            span = own if own is not None else span
            own = _first_span_text(_elements(el))
            deep = own if own is not None else deep
            own = _first_text(el)
            direct = own if own is not None else direct


_NO_VALUES = (None, None, None)


def page_facts(html: str | None) -> dict | None:
    """The facts of one page; ``None`` for NULL or empty markup."""
    if not html:
        return None
    builder = _TreeBuilder()
    try:
        builder.feed(html)
        builder.close()
    except Exception:
        return None
    title = headline = meta = None
    parts: list[str] = []
    features = []
    # Elements yet to visit, the next one last: whether it is inside a description, and its dd values.
    stack = [(builder.root, False, _NO_VALUES)]
    while stack:
        el, described, values = stack.pop()
        tag = el.tag
        if tag == "title" and title is None:
            title = _first_text(el) or ""
        elif tag == "meta" and meta is None and el.attrs.get("name") == "description" and "content" in el.attrs:
            meta = el.attrs["content"]
        elif tag == "div":
            cls = el.attrs.get("class", "")
            if headline is None and "flex-col text-xl" in cls:
                for inner in _elements(el):
                    t = _first_text(inner)
                    if t is not None and "€" in t:
                        headline = t
                        break
            if not described and "data-headlessui-state" in el.attrs and "listing-description-text" in cls:
                described = True
                parts.extend(p.strip() for p in _texts_below(el))
        elif tag == "dt":
            span, deep, direct = values
            features.append({"label": _first_text(el), "span": span, "deep_span": deep, "direct": direct})
        inner = [c for c in el.children if isinstance(c, _Node)]
        if any(c.tag == "dt" for c in inner):
            stack.extend((c, described, v) for c, v in zip(reversed(inner), _dd_values(inner)))
        else:
            stack.extend((c, described, _NO_VALUES) for c in reversed(inner))
    return {
        "parsed": True,
        "title": title if title is not None else "",
        "headline": headline if headline is not None else "",
        "description_parts": [p for p in parts if p],
        "meta_description": meta,
        "features": features,
    }


# Facts of so many pages at once are Python objects; those of the rest of a batch are in Arrow arrays.
PAGES_AT_ONCE = 200
_UNREAD = {"parsed": False, "title": None, "headline": None, "description_parts": None, "meta_description": None, "features": None}


@arrow_udf(PAGE_FACTS)
def parse_page(html: pa.Array) -> pa.Array:
    """One facts struct per page; ``parsed`` is false for markup that cannot be read."""
    kind = to_arrow_type(PAGE_FACTS)
    parts = [pa.array([], kind)]
    for start in range(0, len(html), PAGES_AT_ONCE):
        parts.append(pa.array([page_facts(page.as_py()) or _UNREAD for page in html.slice(start, PAGES_AT_ONCE)], kind))
    return pa.concat_arrays(parts)


# Marked so that Spark keeps filters above it: pushed below, they would parse each page again.
parse_page = parse_page.asNondeterministic()
