"""Repository cards of one ranked-board page, read with a tolerant HTML parser.

A card is an ``article`` element whose class tokens include ``Box-row``.
From each card the parser takes: the ``href`` of the first link inside the
card's first ``h2``; the text of the first element with
``itemprop="programmingLanguage"``; the texts of the first two ``a``
elements whose class tokens include both ``Link`` and ``Link--muted``
(stars, then forks); and the text of the first element with the class token
``float-sm-right`` (stars gained today).  Text is all descendant text with
entities decoded.  Unclosed tags are tolerated: an end tag closes the
nearest open element of that name, and void elements never open.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

_VOID = frozenset(
    {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
)
_FIRST_COUNT = re.compile(r"[0-9,]+")
_DIGITS = re.compile(r"[0-9]+")
_SPACE_OR_COMMA = re.compile(r"[\s,]")


class _Card:
    __slots__ = ("h2_depth", "h2_done", "link_seen", "href", "lang", "muted", "today", "depth")

    def __init__(self, depth: int):
        self.depth = depth
        self.h2_depth: int | None = None
        self.h2_done = False
        self.link_seen = False
        self.href: str | None = None
        self.lang: list[str] | None = None
        self.muted: list[list[str]] = []
        self.today: list[str] | None = None


class CardParser(HTMLParser):
    """Collects raw card fields in document order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[str] = []
        self.open: list[_Card] = []  # an article left unclosed holds those after it
        self.cards: list[_Card] = []
        self.captures: list[tuple[int, list[str]]] = []

    def handle_starttag(self, tag, attrs):
        attr = {}
        for k, v in attrs:
            attr.setdefault(k, v)
        classes = (attr.get("class") or "").split()
        if tag in _VOID:
            self._textless(attr)
            return
        self.stack.append(tag)
        depth = len(self.stack)
        for card in self.open:
            self._field(card, tag, attr, classes, depth)
        if tag == "article" and "Box-row" in classes:
            self.open.append(_Card(depth))
            self.cards.append(self.open[-1])

    def _textless(self, attr):
        """An element without text can still be the first that names a language."""
        for card in self.open:
            if card.lang is None and attr.get("itemprop") == "programmingLanguage":
                card.lang = []

    def _field(self, card, tag, attr, classes, depth):
        if tag == "h2" and card.h2_depth is None and not card.h2_done:
            card.h2_depth = depth
        if tag == "a":
            if card.h2_depth is not None and not card.link_seen:
                card.link_seen = True
                card.href = attr.get("href")
            if "Link" in classes and "Link--muted" in classes and len(card.muted) < 2:
                buf: list[str] = []
                card.muted.append(buf)
                self.captures.append((depth, buf))
        if card.lang is None and attr.get("itemprop") == "programmingLanguage":
            card.lang = []
            self.captures.append((depth, card.lang))
        if card.today is None and "float-sm-right" in classes:
            card.today = []
            self.captures.append((depth, card.today))

    def handle_startendtag(self, tag, attrs):
        # A self-closed element has no text; only a self-closed link matters.
        self._textless(dict(attrs))
        for card in self.open:
            if tag == "a" and card.h2_depth is not None and not card.link_seen:
                card.link_seen = True
                card.href = dict(attrs).get("href")

    def handle_endtag(self, tag):
        if tag not in self.stack:
            return
        idx = len(self.stack) - 1 - self.stack[::-1].index(tag)
        del self.stack[idx:]
        depth = len(self.stack)
        self.captures = [(d, b) for d, b in self.captures if d <= depth]
        for card in self.open:
            if card.h2_depth is not None and card.h2_depth > depth:
                card.h2_depth = None
                card.h2_done = True
        self.open = [card for card in self.open if card.depth <= depth]

    def handle_data(self, data):
        for _, buf in self.captures:
            buf.append(data)

    def finish(self) -> list[_Card]:
        self.close()
        return self.cards


def _count(digits: str) -> int | None:
    """A count; None for one that no 64-bit column can hold."""
    return value if len(digits.lstrip("0")) < 20 and (value := int(digits)) < 1 << 63 else None


def _decimal(text: str) -> int | None:
    cleaned = _SPACE_OR_COMMA.sub("", text)
    return _count(cleaned) if cleaned.isascii() and cleaned.isdigit() else None


def read_cards(html: str | None) -> tuple[str | None, list[tuple]]:
    """``(reason, cards)`` of one page; ``reason`` is NULL when every card is well formed.

    Each card is ``(sort_index, repository_name, repo_language, star_num,
    fork_num, repo_star_today)``.
    """
    if html is None:
        return "no_cards", []
    parser = CardParser()
    parser.feed(html)
    raw = parser.finish()
    if not raw:
        return "no_cards", []
    cards = []
    malformed = False
    for index, card in enumerate(raw, start=1):
        stars = _decimal("".join(card.muted[0])) if len(card.muted) > 0 else None
        forks = _decimal("".join(card.muted[1])) if len(card.muted) > 1 else None
        today = 0
        if card.today is not None:
            run = _FIRST_COUNT.search("".join(card.today))
            if run is not None:
                digits = run.group(0).replace(",", "")
                today = _count(digits) if _DIGITS.fullmatch(digits) else None
        if card.href is None or stars is None or forks is None or today is None:
            malformed = True
            continue
        lang = "".join(card.lang).strip() if card.lang is not None else ""
        cards.append((index, card.href.lstrip("/"), lang, stars, forks, today))
    if malformed:
        return "malformed_card", []
    return None, cards
