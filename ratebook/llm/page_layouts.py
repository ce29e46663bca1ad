"""Made-up pages with labelled blocks, to train the block labeller on.

Pages differ in their elements, class names, order and language-like words, so that the
labeller learns what surrounds a main text rather than one site's layout. Blocks
of main text begin with ``MAIN``, a private-use character that is taken off before training.
"""

from __future__ import annotations

import random

MAIN = "\ue000"
_MAIN_BOXES = ["article", "article", "main", 'div class="content"', 'div class="post-content"', 'div id="article-body"',
               'div class="entry"', 'section class="story"', 'div class="text"', 'div role="main"']
_OUTER = ["body", 'div class="wrapper"', 'div id="page"', 'div class="container"', "main"]
# Boxes around what is not main text, and words that are usual in them.
_OTHER = {
    "menu": (["nav", 'div class="menu"', 'ul class="navigation"', 'div id="nav"', 'div class="breadcrumbs"'],
             "home about contact news sport shop login search products services archive"),
    "header": (["header", 'div class="header"', 'div id="masthead"', 'div class="top-bar"'], "welcome site logo register subscribe"),
    "footer": (["footer", 'div class="footer"', 'div id="footer"', 'div class="site-info"'],
               "© copyright rights reserved privacy terms imprint powered"),
    "sidebar": (["aside", 'div class="sidebar"', 'div id="secondary"', 'div class="related"', 'section class="widget"'],
                "related popular recent more posts trending tags read"),
    "notice": (['div class="cookie-notice"', 'div id="consent"', 'div class="banner"', 'div class="popup"', 'div role="alert"'],
               "we use cookies accept settings agree notice website experience"),
    "advert": (['div class="ad"', 'div class="ads"', 'div id="advert"', 'div class="sponsored"', 'aside class="promo"'],
               "advertisement sponsored buy now offer sale free"),
    "form": (["form", 'form class="newsletter"', 'div class="signup-form"'], "email name password send submit subscribe newsletter"),
    "comments": (['div class="comments"', 'section id="comments"', 'ol class="comment-list"', 'div class="responses"'],
                 "reply says comment posted ago thanks great report"),
}
_SYLLABLES = "the an er in th on re ed ly ti ou st es en nd la de que ion ent ver sch ein ung ch el os ado con é ü ñ a o".split()


def _words(rng: random.Random, low: int, high: int, usual: str = "") -> list[str]:
    words = ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(low, high))]
    known = usual.split()
    return [rng.choice(known) if known and rng.random() < 0.35 else w for w in words]


def _sentence(words: list[str]) -> str:
    return " ".join(words).capitalize() + "."


def _box(tag: str, content: str) -> str:
    return f"<{tag}>{content}</{tag.split()[0]}>"


def _other(rng: random.Random, kind: str) -> str:
    boxes, usual = _OTHER[kind]
    if kind == "menu" or kind in ("sidebar", "footer") and rng.random() < 0.5:
        items = "".join(f'<li><a href="/x">{" ".join(_words(rng, 1, 4, usual))}</a></li>' for _ in range(rng.randint(2, 9)))
        return _box(rng.choice(boxes), items if rng.random() < 0.2 else f"<ul>{items}</ul>")
    blocks = [_sentence(_words(rng, 2, 40 if kind in ("comments", "notice") else 14, usual)) for _ in range(rng.randint(1, 5))]
    tag = rng.choice(["p", "div", "h3", "h4", "td", "dd", ""])
    content = "".join(_box(tag, b) for b in blocks) if tag else blocks[0]
    return _box(rng.choice(boxes), {"td": f"<table><tr>{content}</tr></table>", "dd": f"<dl>{content}</dl>"}.get(tag, content))


def _main_text(rng: random.Random) -> str:
    def block(tag: str, low: int, high: int) -> str:
        words = _words(rng, low, high)
        if rng.random() < 0.15:
            words[0] = f'<a href="/y">{words[0]}</a>'
        return f"<{tag}>{MAIN}{_sentence(words)}</{tag}>"

    def table() -> str:
        rows = [[block("th" if head else "td", 1, 6) for _ in range(width)] for width in [rng.randint(2, 4)] for head in (1, *[0] * rng.randint(1, 6))]
        caption = block("caption", 2, 10) if rng.random() < 0.3 else ""
        return _box("table", caption + "".join(_box("tr", "".join(cells)) for cells in rows))

    def terms() -> str:
        return _box("dl", "".join(block("dt", 1, 4) + block("dd", 2, 20) for _ in range(rng.randint(1, 6))))

    def items() -> str:
        return _box(rng.choice(["ul", "ol"]), "".join(block("li", 1, 15) for _ in range(rng.randint(2, 7))))

    def figure() -> str:
        return _box("figure", '<img src="/z">' + block("figcaption", 2, 20))

    parts = [block("h1", 1, 10)]
    for _ in range(rng.randint(1, rng.choices([14, 60, 400], [92, 7, 1])[0])):
        kind = rng.random()
        if kind < 0.7:
            parts.append(block("p", 1, 80))
        elif kind < 0.8:
            parts.append(block(rng.choice(["h2", "h3", "h4"]), 1, 8))
        elif kind < 0.84:
            parts.append(block(rng.choice(["blockquote", "pre"]), 5, 30))
        else:
            parts.append(rng.choice([table, terms, items, items, figure])())
        if rng.random() < 0.06:
            parts.append(_other(rng, rng.choice(["advert", "form", "sidebar"])))
    if rng.random() < 0.06:  # some texts say one thing over and over
        parts += [block("p", 1, 6)] * rng.randint(10, 120)
    return _box(rng.choice(_MAIN_BOXES), "".join(parts))


def made_page(seed: int) -> str:
    """One page; equal seeds give equal pages."""
    rng = random.Random(seed)
    before = [k for k in ("notice", "header", "menu", "advert", "sidebar") if rng.random() < 0.5]
    after = [k for k in ("comments", "sidebar", "form", "advert", "menu", "footer", "notice") if rng.random() < 0.4]
    content = "".join(_other(rng, k) for k in before) + _main_text(rng) + "".join(_other(rng, k) for k in after)
    for tag in rng.sample(_OUTER, rng.randint(0, 2)):
        content = _box(tag, content)
    return f"<html><body>{content}</body></html>"
