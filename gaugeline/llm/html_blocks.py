"""Cut raw web pages into blocks of text, each with the path of tags that leads to it."""

from __future__ import annotations

import html
import re
from typing import NamedTuple

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|template|svg)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<rest>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>"
    r"|<[!?/][^>]*+>", re.S | re.I)
ATTRIBUTE = re.compile(r"(?:\b(?:class|id|role))\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd mark q s samp small span strike"
                   " strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SELF_CLOSING = frozenset("li dt dd tr td th option p".split())
NAME = re.compile(r"[a-z]+")


class Block(NamedTuple):
    text: str
    path: tuple[str, ...]  # tags from the page down, each followed by the words of its class, id and role
    link_share: float  # of the characters, those inside links


def page_blocks(page: str) -> list[Block]:
    """The blocks of a page in page order.

    Character references are decoded and white space is single.  Inline tags
    and line breaks do not end a block.  Comments, scripts and styles have no
    text.  Unclosed and stray tags are allowed.
    """
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    linked = links = at = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split()) if parts else ""
        if text:
            blocks.append(Block(text, tuple(w for _, words in stack for w in words), min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    for token in TOKEN.finditer(page):
        if token.start() > at:
            text = html.unescape(page[at:token.start()])
            parts.append(text)
            linked += len(text) if links else 0
        at = token.end()
        tag = (token["tag"] or "").lower()
        if tag in INLINE:
            if tag == "a":
                links = 0 if token["close"] else 1
            elif tag == "br":
                parts.append(" ")
            continue
        if not tag:
            continue
        flush()
        links = 0
        if token["close"]:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
        elif tag not in VOID:
            if stack and stack[-1][0] in SELF_CLOSING and stack[-1][0] in (tag, "p"):
                stack.pop()
            names = [f".{w}" for m in ATTRIBUTE.finditer(token["rest"] or "")
                     for w in NAME.findall((m[1] or m[2] or m[3] or "").lower())]
            stack.append((tag, (tag, *names)))
    if at < len(page):
        parts.append(html.unescape(page[at:]))
    flush()
    return blocks
