"""Labelled pages that the page text classifier is trained on.

The pages are made up.  They show where articles and everything else stand on
usual layouts; since only numbers of words count, their texts are filler.  The
text of a block that belongs to the article begins with ``+``.
"""

from __future__ import annotations


def keep(*words: int, tag: str = "p") -> str:
    """Blocks of the article with so many words each."""
    return "".join(f"<{tag}>+{'word ' * n}</{tag}>" for n in words)


def drop(*words: int, tag: str = "div") -> str:
    """Blocks that do not belong to the article."""
    return "".join(f"<{tag}>{'word ' * n}</{tag}>" for n in words)


def links(*words: int) -> str:
    return "<ul>" + "".join(f"<li><a href='/'>{'word ' * n}</a></li>" for n in words) + "</ul>"


def linked(words: int, after: int) -> str:
    """A block of the article that begins with a link."""
    return f"<p><a href='/'>+{'word ' * words}</a> {'word ' * after}</p>"


TITLE = {"tag": "h1"}

SAMPLES = [
    # An article element with texts of any length; all that stands outside it is something else.
    f"<nav>{links(1, 1, 2, 1)}</nav>{drop(9)}<article>{keep(6, **TITLE)}{keep(80, 1, 44, 2, 130, 1)}</article><footer>{drop(8)}</footer>",
    f"<header>{drop(2, 6)}{links(1, 2, 1)}</header><main>{keep(12, **TITLE)}{keep(3, 1, 1, 2)}</main>{drop(30, 55)}<footer>{links(2, 2)}{drop(12)}</footer>",
    f"{drop(25)}<nav>{links(3, 1)}</nav><article>{keep(1, **TITLE)}{keep(1)}</article>{drop(60)}<aside>{drop(40)}{links(6, 7, 5)}</aside>",
    f"<article>{keep(9, **TITLE)}{linked(5, 0)}{linked(4, 20)}{keep(35, 2)}{linked(1, 0)}<div class='notice'>{drop(22)}</div>{keep(70)}"
    f"<form>{drop(4, 11)}</form>{keep(2, 15)}<div class='ad'>{drop(18)}</div>{keep(28, 1)}</article><section id='comments'>{drop(3, 50, 2, 33)}</section>",
    f"<main>{keep(5, **TITLE)}{keep(90, 200, 4)}<aside>{drop(70)}</aside>{keep(16)}<footer>{drop(14)}</footer></main>{drop(3, 100)}",
    f"<div class='cookie-banner'>{drop(45)}</div><article>{keep(8, **TITLE)}{keep(20, 20, 20)}</article><article class='comment'>{drop(60)}</article>{links(4, 4, 4)}",
    # Articles of two or three blocks, alone on the page or among links: texts and links of any length belong to them.
    *[f"<article>{a}{b}</article>" for a in (keep(1), keep(50), linked(3, 0)) for b in (keep(2), keep(9), keep(25), linked(4, 1))],
    *[f"{links(2)}<article>{a}{b}{a}</article>{links(3)}" for a in (keep(2), linked(2, 0)) for b in (keep(1), keep(60), linked(5, 0))],
    # No article element: long texts with few links, and the short ones between them.
    f"{drop(2)}{links(1, 1, 1, 2)}{keep(7, **TITLE)}{keep(60, 3, 85, 40, 1, 55)}{links(3, 3, 4)}{drop(9)}",
    f"<div class='menu'>{links(1, 2)}</div>{keep(5, **TITLE)}{keep(30, 48, 2, 33, 90)}<div class='comments'>{drop(40, 2, 25)}</div><div id='footer'>{drop(7)}</div>",
    f"{links(2, 1, 2)}{drop(3)}{links(1, 1)}{keep(9, **TITLE)}{linked(3, 40)}{keep(120, 6, 75)}{linked(2, 33)}{links(5, 6, 7, 4)}{drop(11)}{links(1, 1)}",
    f"{keep(6, **TITLE)}{keep(25, 31, 4, 62)}{drop(6)}",
    # The same with shorter texts, down to a few lines.
    *[f"{drop(2)}{links(1, 2)}{keep(6, **TITLE)}{keep(n, 3, n + 5, n, 2, n + 3, n)}{drop(n // 3)}{links(2, 1)}" for n in (15, 18, 21, 27)],
    *[f"{keep(n)}" for n in (16, 19, 40)],
    *[f"{keep(n + 9, n)}" for n in (15, 20, 28)],
    *[f"<div class='notice'>{drop(n)}</div>{keep(n, 2 * n)}<footer>{drop(n, 2 * n)}</footer>" for n in (17, 30)],
    # Pages without an article.
    f"{links(1, 1, 2, 3)}{drop(4)}{links(6, 5, 7)}{drop(5)}{links(1, 2)}",
    f"<div class='login'>{drop(3, 20)}</div>{drop(2)}{links(2, 2)}<footer>{drop(30)}</footer>",
]
