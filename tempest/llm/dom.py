"""A small HTML reader: the elements of a page and the text in each."""

from __future__ import annotations

import html
import re

#: Tokens: comments, declarations, tags with their attributes, and tags with a stray quote.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>", re.S)
LABELS = re.compile(r"(?:class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is never shown as text of the page.
HIDDEN = frozenset("script style noscript template title textarea select iframe svg object".split())
#: Elements inside a line; all others start a new block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark "
                   "q s samp small span strike strong sub sup time tt u var wbr img".split())
#: Open elements that a start tag closes first, up to the nearest element of the second set.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}), "body": ({"head"}, {"html"}),
}
PARAGRAPH_ENDS = frozenset(
    "address article aside blockquote center details div dl fieldset figure footer form h1 h2 h3 h4 "
    "h5 h6 header hr main menu nav ol p pre section table ul".split())


class Page:
    """Elements in page order: ``tags``, ``parents`` and ``labels`` (class, id and role words);
    ``texts`` holds the pieces of text as pairs of element and string."""

    def __init__(self, source: str) -> None:
        self.tags, self.parents, self.labels = ["#page"], [-1], [""]
        self.marks = [""]
        self.texts: list[tuple[int, str]] = []
        stack, at = [0], 0
        while match := TOKEN.search(source, at):
            self._text(stack[-1], source[at:match.start()])
            at = match.end()
            name = match[2] or match[5]
            if name is None:
                continue
            name = name.lower()
            if match[1] or match[4]:
                self._end(stack, name)
                continue
            attributes = match[3] or match[6] or ""
            self._close_before(stack, name)
            if name in HIDDEN:
                if not attributes.endswith("/"):
                    end = re.compile(f"</{re.escape(name)}\\b[^>]*>", re.I).search(source, at)
                    at = end.end() if end else len(source)
                continue
            if name not in INLINE:
                self.texts.append((stack[-1], " "))
            if name in VOID:
                continue
            self.tags.append(name)
            self.parents.append(stack[-1])
            self.labels.append(" ".join("".join(x) for x in LABELS.findall(attributes)) if attributes else "")
            self.marks.append(attributes)
            stack.append(len(self.tags) - 1)
        self._text(stack[-1], source[at:])

    def _text(self, element: int, text: str) -> None:
        if text:
            self.texts.append((element, html.unescape(text) if "&" in text else text))

    def _end(self, stack: list[int], name: str) -> None:
        if name not in INLINE:
            self.texts.append((stack[-1], " "))
        for k in range(len(stack) - 1, 0, -1):
            if self.tags[stack[k]] == name:
                del stack[k:]
                break

    def _close_before(self, stack: list[int], name: str) -> None:
        closed, limits = CLOSES.get(name, ((), ()))
        if name in PARAGRAPH_ENDS:
            closed, limits = {"p"}, {"td", "th", "button", "table"}
        if closed:
            first = None
            for k in range(len(stack) - 1, 0, -1):
                tag = self.tags[stack[k]]
                if tag in limits:
                    break
                if tag in closed:
                    first = k
            if first is not None:
                del stack[first:]
