"""Web pages as a sequence of text blocks, each with the elements around it."""

from __future__ import annotations

import re
from html import unescape

#: Elements that don't interrupt a block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q ruby rp rt s samp small span strike strong sub sup time tt u var wbr "
    "math maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics".split()
)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An open element of the same kind ends where the next one begins.
_ENDS_SAME = frozenset("p li dt dd tr td th option".split())
#: What can stand in the head; anything else begins the body.
_IN_HEAD = frozenset("html head base basefont bgsound link meta noframes noscript script style template title".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    # Only svg and the hidden notes of formulas can end at their own tag.
    r"|<(?P<raw>(?P<closable>svg|annotation-xml|annotation)|script|style|noscript|template|textarea|select|iframe|object|title)(?=[\s/>])(?:[^>\"']|\"[^\"]*\"|'[^']*')*>"
    r"(?:(?<=/>)(?(closable)|(?!))|.*?(?:</(?P=raw)\s*>|\Z))"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<more>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)"
    r"|(?P<text>[^<]+|<)",
    re.S | re.I,
)
_NAMED = re.compile(r"\b(?:class|id|role|itemprop|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")


#: An element with more than this share of a page's text is a frame of the page.
_FRAME = 0.9


class _Element:
    """An open element: its tag, the words of its class, id and role, and how
    much text it holds."""

    def __init__(self, tag: str, more: str):
        self.tag, self.held = tag, 0
        # What a page's outermost elements are called says nothing of one block.
        named = more and tag not in ("html", "body")
        self.words = [w.lower() for m in _NAMED.findall(more) for w in _WORD.findall(" ".join(m))] if named else []

    def names(self, total: int) -> list[str]:
        """The tag and the words, which get a mark if this frames the page: a
        frame named for its sidebar isn't one."""
        mark = "~" if self.held > _FRAME * total else ""
        return [f"<{self.tag}>", *[mark + w for w in self.words]]


def blocks(html: str | None) -> list[tuple[str, tuple[str, ...], int]]:
    """(text, names of the elements around it, characters inside links) of each
    block in page order.

    References are decoded, white space is turned into single blanks, and
    blocks without text are left out.  Text in the head, in scripts, styles and
    other hidden elements isn't shown and gives no block.  The head ends at the
    first text or element that can't stand in it, whether or not tags say so.
    """
    out, stack, parts = [], [], []
    linked = 0

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            out.append((text, tuple(stack), linked))
            for element in stack:
                element.held += len(text)
        parts.clear()
        linked = 0

    in_head = False
    for m in _TOKEN.finditer(html or ""):
        text = m["text"]
        begun = (m["raw"] or m["name"] or "").lower()
        if in_head and (text and text.strip() or begun == "body" or begun and not m["end"] and begun not in _IN_HEAD):
            in_head = False
            stack = [x for x in stack if x.tag != "head"]
        if text:
            if not in_head:
                parts.append(text)
                if any(x.tag == "a" for x in stack):
                    linked += len(text.strip())
            continue
        tag = (m["name"] or "").lower()
        if not tag:
            if m["raw"] and m["raw"].lower() != "title":
                parts.append(" ")
            continue
        if tag == "head":
            in_head = not m["end"]
        if tag == "br":
            parts.append(" ")
        elif tag not in INLINE:
            close()
        if m["end"]:
            at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i].tag == tag), None)
            if at is not None:
                del stack[at:]
        elif tag not in VOID and not m["more"].endswith("/"):
            if tag not in INLINE:
                # A new block ends an open paragraph, and an item ends the one before.
                for i in range(len(stack) - 1, -1, -1):
                    if stack[i].tag == "p" or tag in _ENDS_SAME and stack[i].tag == tag:
                        del stack[i:]
                        break
                    if stack[i].tag not in INLINE:
                        break
            stack.append(_Element(tag, m["more"]))
    close()
    total = sum(len(text) for text, _, _ in out)
    return [(text, tuple(n for x in around for n in x.names(total)), linked) for text, around, linked in out]
