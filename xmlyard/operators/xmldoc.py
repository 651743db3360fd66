"""Per-document XML helpers built on the standard library's expat parser.

Spark runs these inside Arrow-batched tasks; each call sees one document's
text. They decide well-formedness, turn a document into node rows, apply the
lenient pre-parse repair, and pull spec columns out of repeated records.

Parsing rules shared by every job:

* no namespace processing: a prefix is part of the name (``ext:trace``);
* entities declared in a DTD are never expanded and count as undefined;
  external entities are never fetched;
* one leading byte-order mark character is allowed;
* a text run that holds only space, tab, CR and LF makes no data node.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from xml.parsers import expat

BOM = "﻿"
XML_SPACE = " \t\r\n"

# The five entities every XML parser knows, and character references.
PREDEFINED_ENTITY = r"(?:amp|lt|gt|quot|apos|#[0-9]+|#x[0-9a-fA-F]+);"
_BARE_AMP = re.compile("&(?!" + PREDEFINED_ENTITY + ")")
# Sections whose text is taken as it is, and how they end.
_VERBATIM = {"<![CDATA[": "]]>", "<!--": "-->"}
_VERBATIM_START = re.compile(r"<!\[CDATA\[|<!--")
# A doctype: its name, then an external id and declarations in brackets, in
# which quoted text, comments and instructions may hold any of ``]`` and ``>``.
_DOCTYPE = r"""<!DOCTYPE\s+[^\s\[>"']+((?:[^\[>"']|"[^"]*"|'[^']*')*+(?:\[(?:<!--.*?-->|<\?.*?\?>|"[^"]*"|'[^']*'|(?!<!--|<\?)[^\]"'])*+\]\s*+)?+)>"""
_BEFORE_DOCTYPE = re.compile(r"\A(?:﻿)?(?:\s+|<\?.*?\?>|<!--.*?-->)*+", re.S)
_DOCTYPE_HERE = re.compile(_DOCTYPE, re.S)
_PROLOG = re.compile(r"\A(?:﻿)?(?:\s+|<\?.*?\?>|<!--.*?-->|" + _DOCTYPE + ")*", re.S)


class XmlReject(Exception):
    def __init__(self, message: str, line: int | None, column: int | None):
        super().__init__(message)
        self.line = line
        self.column = column


def _parser() -> expat.XMLParserType:
    p = expat.ParserCreate(encoding="UTF-8")
    p.ordered_attributes = True
    p.buffer_text = True
    p.buffer_size = 1 << 16

    def default(data):
        # With a default handler set, references to DTD entities are handed
        # over unexpanded; they count as undefined.
        if data.startswith("&") and data.endswith(";"):
            raise XmlReject(
                f"undefined entity {data}", p.CurrentLineNumber, p.CurrentColumnNumber + 1
            )

    p.DefaultHandler = default
    # Character data must have its own handler, or predefined entity
    # references would reach the default handler too.
    p.CharacterDataHandler = _ignore
    return p


def _ignore(*args):
    return None


def find_doctype(text: str) -> re.Match | None:
    """The document's doctype; group 1 is what follows its name."""
    if "<!DOCTYPE" not in text:
        return None
    return _DOCTYPE_HERE.match(text, _BEFORE_DOCTYPE.match(text).end())


def without_declarations(text: str) -> str:
    """The text with spaces for all that a doctype declares, so that no
    entity or default attribute of it gets into the document. Line numbers
    stay."""
    found = find_doctype(text)
    if not found:
        return text
    a, b = found.span(1)
    return text[:a] + re.sub(r"[^\n]", " ", text[a:b]) + text[b:]


def _run(p: expat.XMLParserType, text: str) -> None:
    text = without_declarations(text.removeprefix(BOM))
    try:
        p.Parse(text.encode("utf-8"), True)
    except expat.ExpatError as e:
        raise XmlReject(expat.errors.messages[e.code], e.lineno, e.offset + 1) from None
    finally:
        # The handler refers to its parser; apart, both and the document's
        # elements are freed at once, not at some later garbage collection.
        p.DefaultHandler = None


def check(text: str | None) -> tuple[bool, str | None, int | None, int | None, str | None]:
    """Well-formedness of one document.

    Returns ``(ok, error, line, column, root_name)``; line and column are
    1-based positions of the first error.
    """
    if text is None:
        return False, "no text", None, None, None
    p = _parser()
    root = []

    def start(name, attrs):
        if not root:
            root.append(name)

    p.StartElementHandler = start
    try:
        _run(p, text)
    except XmlReject as e:
        return False, str(e), e.line, e.column, None
    return True, None, None, None, root[0] if root else None


def split_prolog(text: str) -> tuple[str, str]:
    """Split off the prolog: declaration, doctype, comments, PIs, space."""
    m = _PROLOG.match(text)
    end = m.end() if m else 0
    return text[:end], text[end:]


def count_roots(text: str) -> int:
    """Top-level elements of a text that parses as a sequence of roots; 0 if
    it doesn't."""
    prolog, body = split_prolog(text)
    p = _parser()
    depth = [0]
    closed = [0]

    def start(name, attrs):
        depth[0] += 1

    def end(name):
        depth[0] -= 1
        if depth[0] == 1:
            closed[0] += 1

    p.StartElementHandler = start
    p.EndElementHandler = end
    try:
        _run(p, prolog + "<r>" + body + "</r>")
    except XmlReject:
        return 0
    return closed[0]


def has_one_root(text: str) -> bool:
    """Whether the text after the prolog, up to its first error, is a single
    element with no text beside it."""
    prolog, body = split_prolog(text)
    p = _parser()
    depth, starts, beside = [0], [0], [False]

    def start(name, attrs):
        depth[0] += 1
        starts[0] += depth[0] == 2

    def end(name):
        depth[0] -= 1

    def chars(data):
        beside[0] = beside[0] or (depth[0] == 1 and bool(data.strip(XML_SPACE)))

    p.StartElementHandler = start
    p.EndElementHandler = end
    p.CharacterDataHandler = chars
    try:
        _run(p, prolog + "<r>" + body + "</r>")
    except XmlReject:
        pass
    return starts[0] == 1 and not beside[0]


def fix_ampersands(text: str) -> str:
    """Escape every ``&`` that does not start a predefined entity or a
    character reference, leaving CDATA sections and comments untouched.

    A section without an end is ordinary text. Its end is looked for only
    once, so the time is in proportion to the text."""
    if "&" not in text:
        return text
    out, done, at, endless = [], 0, 0, set()
    while start := _VERBATIM_START.search(text, at):
        at, kind = start.end(), start[0]
        end = -1 if kind in endless else text.find(_VERBATIM[kind], at)
        if end < 0:
            endless.add(kind)
            continue
        at = end + len(_VERBATIM[kind])
        out += [_BARE_AMP.sub("&amp;", text[done : start.start()]), text[start.start() : at]]
        done = at
    return "".join(out) + _BARE_AMP.sub("&amp;", text[done:])


def wrap_roots(text: str, wrap_root: str) -> str:
    prolog, body = split_prolog(text)
    return f"{prolog}<{wrap_root}>{body}</{wrap_root}>"


def repair(text: str, wrap_root: str | None = "wrapped") -> tuple[str, bool]:
    """Lenient pre-parse repair: escape bare ``&`` and unknown entity
    references, then wrap the text after the prolog when it is not one root
    element (several roots, none, or text beside it).

    Returns ``(repaired_text, wrapped)``.
    """
    fixed = fix_ampersands(text)
    if wrap_root is None:
        return fixed, False
    if not has_one_root(fixed):
        return wrap_roots(fixed, wrap_root), True
    return fixed, False


# --------------------------------------------------------------------------
# node table
# --------------------------------------------------------------------------

NODE_FIELDS = (
    "node_id", "parent_id", "open_seq", "close_seq", "depth", "kind", "name", "value", "attrs",
)


def shred(text: str) -> list[tuple]:
    """All nodes of one well-formed document, in document order.

    Each node is a tuple in ``NODE_FIELDS`` order. ``node_id`` is the
    preorder number (0 for the document); ``open_seq``/``close_seq`` number
    the start and end events from one counter, so a descendant's interval
    lies inside its ancestor's. Raises ``XmlReject`` for a malformed text.
    """
    text = text.removeprefix(BOM)
    p = _parser()
    nodes: list[list] = []
    stack: list[list] = []  # open nodes
    counter = [0]
    pending: list[str] = []
    cdata: list[str] | None = None
    state = {"cdata": None}

    def open_node(kind, name, value, attrs):
        parent = stack[-1] if stack else None
        node = [len(nodes), parent[0] if parent else None, counter[0], None,
                (parent[4] + 1) if parent else 0, kind, name, value, attrs]
        counter[0] += 1
        nodes.append(node)
        return node

    def close_node(node):
        node[3] = counter[0]
        counter[0] += 1

    def leaf(kind, name, value, attrs=None):
        close_node(open_node(kind, name, value, attrs or []))

    def flush():
        if pending:
            s = "".join(pending)
            pending.clear()
            if s.strip(XML_SPACE):
                leaf("data", "", s)

    def pairs(flat):
        return [(flat[i], flat[i + 1]) for i in range(0, len(flat), 2)]

    def xml_decl(version, encoding, standalone):
        attrs = []
        if version is not None:
            attrs.append(("version", version))
        if encoding is not None:
            attrs.append(("encoding", encoding))
        if standalone != -1:
            attrs.append(("standalone", "yes" if standalone == 1 else "no"))
        leaf("declaration", "", "", attrs)

    def doctype_start(name, sysid, pubid, internal):
        flush()
        doctype = find_doctype(text)
        node = open_node("doctype", "", doctype[0][10:-1] if doctype else name, [])
        state["doctype"] = node

    def doctype_end():
        node = state.pop("doctype", None)
        if node is not None:
            close_node(node)

    def start(name, attrs):
        flush()
        stack.append(open_node("element", name, "", pairs(attrs)))

    def end(name):
        flush()
        close_node(stack.pop())

    def chars(data):
        if state["cdata"] is not None:
            state["cdata"].append(data)
        else:
            pending.append(data)

    def cdata_start():
        flush()
        state["cdata"] = []

    def cdata_end():
        leaf("cdata", "", "".join(state["cdata"]))
        state["cdata"] = None

    def comment(data):
        flush()
        leaf("comment", "", data)

    def pi(target, data):
        flush()
        leaf("pi", target, data)

    p.XmlDeclHandler = xml_decl
    p.StartDoctypeDeclHandler = doctype_start
    p.EndDoctypeDeclHandler = doctype_end
    p.StartElementHandler = start
    p.EndElementHandler = end
    p.CharacterDataHandler = chars
    p.StartCdataSectionHandler = cdata_start
    p.EndCdataSectionHandler = cdata_end
    p.CommentHandler = comment
    p.ProcessingInstructionHandler = pi

    doc = open_node("document", "", "", [])
    stack.append(doc)
    _run(p, text)
    stack.pop()
    close_node(doc)
    return [tuple(n) for n in nodes]


def path_values(text: str) -> dict[str, str]:
    """Values of all elements and attributes of one well-formed document by
    path, such as ``/event[1]/tags[1]/tag[2]`` and ``/event[1]/@type``. Steps
    count same-named siblings; an element's value joins its own data and
    CDATA. Raises ``XmlReject`` for a malformed text."""
    values: dict[str, str] = {}
    paths: dict[int, str] = {}
    seen: Counter = Counter()
    for node_id, parent_id, _, _, _, kind, name, value, attrs in shred(text):
        if kind == "element":
            seen[parent_id, name] += 1
            path = f"{paths.get(parent_id, '')}/{name}[{seen[parent_id, name]}]"
            paths[node_id] = path
            values[path] = ""
            values.update((f"{path}/@{attr}", v) for attr, v in attrs)
        elif kind in ("data", "cdata"):
            values[paths[parent_id]] += value
    return values


# --------------------------------------------------------------------------
# records by column spec
# --------------------------------------------------------------------------


class _El:
    __slots__ = ("name", "attrs", "children", "texts")

    def __init__(self, name, attrs):
        self.name = name
        self.attrs = attrs
        self.children = []
        self.texts = []


def parse_tree(text: str, keep_open: int | None = None) -> list[_El]:
    """Top-level elements of a well-formed text as a light element tree.

    With ``keep_open`` a text with an error gives what stands before it. Of the
    elements that are still open there, only those on the first ``keep_open``
    levels are kept.

    ``texts`` holds the element's own character data runs (blank ones
    included) and CDATA sections in document order, so joining them gives
    the element's text exactly."""
    p = _parser()
    tops: list[_El] = []
    stack: list[_El] = []
    pending: list[str] = []
    state = {"cdata": None}

    def flush():
        if pending:
            s = "".join(pending)
            pending.clear()
            if stack:
                stack[-1].texts.append(s)

    def start(name, attrs):
        flush()
        el = _El(name, attrs)
        (stack[-1].children if stack else tops).append(el)
        stack.append(el)

    def end(name):
        flush()
        stack.pop()

    def chars(data):
        if state["cdata"] is not None:
            state["cdata"].append(data)
        else:
            pending.append(data)

    def cdata_start():
        flush()
        state["cdata"] = []

    def cdata_end():
        if stack:
            stack[-1].texts.append("".join(state["cdata"]))
        state["cdata"] = None

    p.StartElementHandler = start
    p.EndElementHandler = end
    p.CharacterDataHandler = chars
    p.StartCdataSectionHandler = cdata_start
    p.EndCdataSectionHandler = cdata_end
    p.CommentHandler = lambda data: flush()
    p.ProcessingInstructionHandler = lambda t, d: flush()
    try:
        _run(p, text)
    except XmlReject:
        if keep_open is None:
            raise
        if len(stack) > keep_open:
            (stack[keep_open - 1].children if keep_open else tops).pop()
    return tops


def element(name: str, children: list[_El]) -> _El:
    made = _El(name, [])
    made.children = children
    return made


def stream_elements(chunks: Iterable[bytes], level: int) -> Iterator[_El]:
    """The elements at depth ``level`` of a UTF-8 document that arrives in
    chunks, each when it is complete. What is above them is not kept."""
    p, stack, complete = _parser(), [], []

    def start(name, attrs):
        el = _El(name, attrs)
        if len(stack) > level:
            stack[-1].children.append(el)
        stack.append(el)

    def end(name):
        el = stack.pop()
        if len(stack) == level:
            complete.append(el)

    def chars(data):
        if len(stack) > level:
            stack[-1].texts.append(data)

    p.StartElementHandler = start
    p.EndElementHandler = end
    p.CharacterDataHandler = chars
    for chunk in chunks:
        p.Parse(chunk, False)
        yield from complete
        complete.clear()
    p.Parse(b"", True)


_TAG = re.compile(rb"""<(?:[^"'>]|"[^"]*"|'[^']*')*+>""")


def element_markup(text: str, path: list[str]) -> list[tuple[dict[str, str], str]]:
    """Attributes and markup, from start tag to end tag as written, of every
    element at a path of names. Raises ``XmlReject`` for a malformed text."""
    text = without_declarations(text.removeprefix(BOM))
    data, p, names, found = text.encode("utf-8"), _parser(), [], []

    def start(name, attrs):
        names.append(name)
        if names == path:
            found.append((dict(zip(attrs[::2], attrs[1::2])), p.CurrentByteIndex))

    def end(name):
        if names == path:
            attrs, begin = found[-1]
            tag = _TAG.match(data, begin)
            if not tag[0].endswith(b"/>"):
                tag = _TAG.match(data, p.CurrentByteIndex)
            found[-1] = attrs, data[begin : tag.end()].decode("utf-8")
        names.pop()

    p.StartElementHandler = start
    p.EndElementHandler = end
    _run(p, text)
    return found


def elements_at(tops: list[_El], path: list[str]) -> list[_El]:
    """All elements at a path of names from the top level, in document order."""
    found, level = [], tops
    for name in path:
        found = [el for el in level if el.name == name]
        level = [child for el in found for child in el.children]
    return found


def content_paths(tops: list[_El]) -> Counter:
    """How many elements and attributes at each path, such as ``/a/b`` and
    ``/a/b/@c``, hold more than whitespace of their own."""
    counts: Counter = Counter()
    todo = [(el, f"/{el.name}") for el in tops]
    while todo:
        el, path = todo.pop()
        if any(t.strip(XML_SPACE) for t in el.texts):
            counts[path] += 1
        for i in range(0, len(el.attrs), 2):
            if el.attrs[i + 1].strip(XML_SPACE):
                counts[f"{path}/@{el.attrs[i]}"] += 1
        todo.extend((child, f"{path}/{child.name}") for child in el.children)
    return counts


def attribute(el: _El, name: str):
    a = el.attrs
    for i in range(0, len(a), 2):
        if a[i] == name:
            return a[i + 1]
    return None


def _first_match(children: list[_El], steps: list[str], attr: str | None):
    head = steps[0]
    for child in children:
        if child.name != head:
            continue
        if len(steps) == 1:
            if attr is None or attribute(child, attr) is not None:
                return child
        else:
            hit = _first_match(child.children, steps[1:], attr)
            if hit is not None:
                return hit
    return None


def compile_columns(record_path: list[str], column_paths: list[list[str]]):
    """Resolve each column path against the record path once per job.

    A column is ``(anchor_level, relative_steps, attribute)``: the record's
    ancestor-or-self at ``anchor_level`` (0 = the document) is where the
    search for the first match starts.
    """
    out = []
    for path in column_paths:
        steps = list(path)
        attr = None
        if steps and steps[-1].startswith("@"):
            attr = steps[-1][1:]
            steps = steps[:-1]
        level = 0
        while level < len(steps) and level < len(record_path) and steps[level] == record_path[level]:
            level += 1
        out.append((level, steps[level:], attr))
    return out


def extract_records(
    tops: list[_El], record_path: list[str], columns, keep_empty: bool = False
) -> list[list]:
    """One list of string values (or None) per record element, in document
    order. Element values join the element's own text runs and CDATA.

    With ``keep_empty`` a parent of the record level that holds no record
    still gives one row: its own and its ancestors' columns are filled and
    the record's columns are None."""
    rows = []

    def value(anchor_children, anchor, rel, attr):
        if rel:
            el = _first_match(anchor_children, rel, attr)
        else:
            el = anchor
        if el is None:
            return None
        if attr is not None:
            return attribute(el, attr)
        return "".join(el.texts)

    def emit(chain):
        row = []
        for anchor_level, rel, attr in columns:
            if anchor_level == 0:
                row.append(value(tops, None, rel, attr))
            elif anchor_level <= len(chain):
                anchor = chain[anchor_level - 1]
                row.append(value(anchor.children, anchor, rel, attr))
            else:
                row.append(None)
        rows.append(row)

    def walk(children, level, chain):
        name = record_path[level]
        found = False
        for el in children:
            if el.name != name:
                continue
            found = True
            chain.append(el)
            if level + 1 == len(record_path):
                emit(chain)
            else:
                walk(el.children, level + 1, chain)
            chain.pop()
        if keep_empty and not found and level + 1 == len(record_path) and level > 0:
            emit(chain)

    walk(tops, 0, [])
    return rows


def records_of(
    text: str, record_path: list[str], columns, unwrap: str | None = None, keep_empty: bool = False
) -> list[list]:
    """Parse ``text`` and return its records; ``unwrap`` names a synthetic
    wrapper root whose children stand in for the top-level elements."""
    tops = parse_tree(text)
    if unwrap is not None and len(tops) == 1 and tops[0].name == unwrap:
        tops = tops[0].children
    return extract_records(tops, record_path, columns, keep_empty)
