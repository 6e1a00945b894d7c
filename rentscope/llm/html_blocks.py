"""Text blocks of a web page in page order, each with the path of tags above it."""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

# What stands in a tag after its name. A new tag ends one that was never closed, so
# each tag is read once, however many are left open.
INSIDE = r"(?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^<>]|<(?![a-z/!?]))*+"

# Comments, elements without page text, tags and declarations. What is left
# open at the end of a page runs to its end.
MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|noscript|template|iframe|svg|title|textarea|select|button)\b" + INSIDE + r">.*?(?:</\1\s*>|\Z)"
    r"|(/?)([a-z][a-z0-9:-]*+)(" + INSIDE + r")>"
    r"|[!?]" + INSIDE + r">)",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
NAME_WORD = re.compile(r"[a-z]+|[A-Z][a-z]*")

# Elements inside a line of text: they neither end a block nor count for its path.
INLINE = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
# Elements that hold no others.
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
# What ends an element that is left open: any new block a paragraph, these the others.
ENDED = {
    "p": None,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}


# Elements kept of a path from either end; deeper nesting has no use for a reader.
PATH_ENDS = 24


class Block(NamedTuple):
    """``path``: the elements above, outermost first, each its name and the words of its class, id and role."""

    path: tuple[tuple[str, ...], ...]
    text: str
    linked: float


def blocks_of(page: str | None) -> list[Block]:
    """The blocks that hold text. References are decoded and white space is one blank."""
    page = page or ""
    found: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    state = {"links": 0, "linked": 0}
    opened: Counter[str] = Counter()

    def close_block() -> None:
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                ends = stack if len(stack) <= 2 * PATH_ENDS else stack[:PATH_ENDS] + stack[-PATH_ENDS:]
                found.append(Block(tuple(words for _, words in ends), text, min(state["linked"] / len(text), 1.0)))
            parts.clear()
        state["linked"] = 0

    at = 0
    for match in MARKUP.finditer(page):
        if match.start() > at:
            parts.append(page[at : match.start()])
            if state["links"]:
                state["linked"] += match.start() - at
        at = match.end()
        name = match[3]
        if not name:
            continue
        name = name.lower()
        if name in INLINE:
            if name == "a":
                state["links"] = 0 if match[2] else 1
            elif name == "br":
                parts.append(" ")
            continue
        close_block()
        if match[2]:
            while opened[name]:
                last, _ = stack.pop()
                opened[last] -= 1
                if last == name:
                    break
        elif name not in EMPTY:
            if stack and stack[-1][0] in ENDED:
                enders = ENDED[stack[-1][0]]
                if enders is None or name in enders:
                    opened[stack.pop()[0]] -= 1
            words = [name]
            if "=" in match[4]:
                for values in NAMES.findall(match[4]):
                    words += [f".{word.lower()}" for word in NAME_WORD.findall("".join(values))]
            stack.append((name, tuple(words)))
            opened[name] += 1
    parts.append(page[at:])
    close_block()
    return found
