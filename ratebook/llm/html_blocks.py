"""Text blocks of an HTML page in page order, each with the tags around it."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Where a tag, comment or declaration begins, and the whole of it. Nothing is tried twice, so
# that odd pages take no longer. A quote that never ends is taken for an ordinary character.
_START = re.compile(r"<(?=[a-zA-Z!?]|/[a-zA-Z])")
_TAG = re.compile(r"""<!--(?s:.*?)(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^'">]|"[^"]*+"|'[^']*+')*+)>""")
_PLAIN_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>")
_MARK = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
# Elements whose content is never text of the page.
_HIDDEN = frozenset("script style noscript template title iframe object svg canvas textarea select option button".split())
_RAW = frozenset("script style textarea title iframe noscript".split())
# Elements that stand within a line of text; all others begin and end a block.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split())
_EMPTY = frozenset("area base col embed hr input link meta param source track".split())
# What a starting element ends if it is still open.
_ENDS = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
         "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "body": {"head"}}


class TextBlock(NamedTuple):
    """A block's text, the names and marks of the elements around it, their number, and its share of link text."""

    text: str
    path: frozenset[str]
    depth: int
    links: float


def text_blocks(html: str | None) -> list[TextBlock]:
    """Blocks with text, character references decoded and white space made single blanks.

    Unclosed and wrongly nested elements are closed where HTML would; scripts, styles,
    comments and form controls are left out. A tag that never ends takes the rest of the page.
    """
    html = html or ""
    found: list[TextBlock] = []
    # Each open element with all names and marks up to it; most elements add none and share their parent's.
    open_: list[tuple[str, frozenset[str], int]] = [("", frozenset(), 0)]
    times_open: Counter[str] = Counter()
    parts: list[str] = []
    linked, in_link, hidden, at = 0, False, 0, 0

    def finish() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            found.append(TextBlock(text, *open_[-1][1:], min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    def close(name: str) -> None:
        nonlocal hidden
        while len(open_) > 1:
            last = open_.pop()[0]
            times_open[last] -= 1
            hidden -= last in _HIDDEN
            if last == name:
                return

    while at < len(html):
        start = _START.search(html, at)
        text = html[at:start.start()] if start else html[at:]
        if text and not hidden:
            parts.append(text)
            linked += len(text) if in_link else 0
        if not start:
            break
        tag = _TAG.match(html, start.start()) or _PLAIN_TAG.match(html, start.start())
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name, ends = tag[2].lower(), bool(tag[1])
        if name in _INLINE:
            in_link = not ends if name == "a" else in_link
            if name == "br":
                parts.append(" ")
            continue
        if name in _EMPTY:
            if name == "hr":
                finish()
            continue
        if tag[3].endswith("/") and not ends and (name == "svg" or times_open["svg"]):
            continue  # Only in drawings does a slash end an element.
        if name not in _HIDDEN:
            finish()
            in_link = False
        if ends:
            if times_open[name]:
                close(name)
            continue
        if open_[-1][0] in _ENDS.get(name, {"p"} if name not in _HIDDEN else ()):
            close(open_[-1][0])
        if name in _RAW:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
            continue
        marks = [name]
        for a, b, c in _MARK.findall(tag[3]) if tag[3] else ():
            marks += [f".{w}" for w in re.split(r"[\s_-]+", (a or b or c).lower()) if w]
        around, depth = open_[-1][1:]
        open_.append((name, around if around.issuperset(marks) else around.union(marks), depth + len(marks)))
        times_open[name] += 1
        hidden += name in _HIDDEN
    finish()
    return found
