"""Labelled web pages to train main-text extraction on, composed from common page layouts."""

from __future__ import annotations

import random
from collections.abc import Iterator

#: Put before every piece of main text; it occurs in no real page and is taken out before features are read.
MARK = "\x02"

MAIN = ["content", "main-content", "post", "post-body", "entry", "entry-content", "article-body", "story", "text", "page-content", "blog-post"]
MENUS = ["menu", "nav", "navbar", "navigation", "main-menu", "breadcrumb", "top-links", "pagination"]
HEADERS = ["header", "site-header", "masthead", "top-bar", "logo", "branding"]
FOOTERS = ["footer", "site-footer", "bottom", "copyright", "legal", "credits"]
SIDEBARS = ["sidebar", "side", "widget", "related", "recent-posts", "tags", "archive", "popular"]
NOTICES = ["cookie-notice", "notice", "alert", "banner", "gdpr", "consent", "popup", "modal", "newsletter", "subscribe"]
ADVERTS = ["ad", "ads", "advert", "advertisement", "sponsored", "promo", "ad-slot"]
COMMENTS = ["comments", "comment", "comment-list", "replies", "discussion", "responses"]
SHARES = ["share", "social", "share-buttons"]


class _Page:
    def __init__(self, rng: random.Random):
        self.rng = rng
        syllables = ["".join(rng.choice("bcdfghklmnprstvwz") + rng.choice("aeiouáéöü") for _ in range(rng.randint(1, 2))) for _ in range(40)]
        self.words = ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(200)]

    def text(self, low: int, high: int) -> str:
        rng = self.rng
        words = rng.choices(self.words, k=int(low * (high / low) ** rng.random()))
        kind = rng.random()
        if kind < 0.08:
            return " ".join(w.upper() + "!!" for w in words)
        if kind < 0.16:
            return " | ".join(words)
        if kind < 0.24:
            return " ".join(w + rng.choice(["***", "$$$", "%%%"]) for w in words)
        words = [w + rng.choice([".", ",", "", "", "", "", "", ""]) for w in words]
        return " ".join(words).capitalize() + rng.choice([".", ".", ".", "", "\n"])

    def links(self, low: int, high: int) -> str:
        items = [f'<a href="/{i}">{self.text(1, 4)}</a>' for i in range(self.rng.randint(low, high))]
        return "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>" if self.rng.random() < 0.7 else " ".join(items)

    def box(self, tag: str, names: list[str], inner: str) -> str:
        """The content in the semantic element or in a plain one named for its role."""
        rng = self.rng
        if tag and rng.random() < 0.5:
            return f"<{tag}>{inner}</{tag}>"
        element, key = rng.choice(["div", "div", "section", "aside" if tag == "aside" else "div"]), rng.choice(["class", "class", "id"])
        return f'<{element} {key}="{rng.choice(names)}">{inner}</{element}>'

    def loose(self) -> str:
        """Text outside the article of any length, so that length alone decides nothing."""
        text = self.text(2, 60)
        return self.rng.choice([f"<p>{text}</p>", text, f"<div>{text}</div>", f"<h3>{self.text(1, 5)}</h3><p>{text}</p>"])

    def body(self) -> str:
        rng, parts = self.rng, []
        if rng.random() < 0.8:
            parts.append(f"<h1>{MARK}{self.text(2, 12)}</h1>")
        for _ in range(rng.randint(1, 9)):
            kind = rng.random()
            if kind < 0.6:
                parts.append(f"<p>{MARK}{self.text(1, 250)}</p>")
            elif kind < 0.7:
                parts.append(f"<p><b>{MARK}{self.text(1, 150)}<br>")
            elif kind < 0.76:
                parts.append(f"<h2>{MARK}{self.text(1, 8)}</h2>")
            elif kind < 0.82:
                parts.append("<ul>" + "".join(f"<li>{MARK}{self.text(1, 25)}</li>" for _ in range(rng.randint(2, 5))) + "</ul>")
            elif kind < 0.86:
                parts.append(f"<blockquote>{MARK}{self.text(5, 60)}</blockquote>")
            elif kind < 0.9:
                parts.append("<table>" + "".join(f"<tr><td>{MARK}{self.text(1, 4)}</td></tr>" for _ in range(3)) + "</table>")
            elif kind < 0.93:
                parts.append(f"<pre>{MARK}{self.text(5, 60)}</pre>")
            elif kind < 0.96:
                parts.append(self.box("", ADVERTS, self.loose()))
            else:
                parts.append(self.box("", SHARES, self.links(2, 4)))
        return "".join(parts)

    def html(self) -> str:
        rng = self.rng
        parts = []
        if rng.random() < 0.5:
            parts.append(self.box("header", HEADERS, f"<h2>{self.text(1, 4)}</h2>" if rng.random() < 0.5 else self.loose()))
        for tag, names, inner, share in (
            ("", NOTICES, lambda: self.loose() + rng.choice(["", "<button>Ok</button>"]), 0.3),
            ("nav", MENUS, lambda: self.links(3, 9), 0.9),
            ("", ADVERTS, self.loose, 0.5),
            ("aside", SIDEBARS, lambda: self.links(2, 6) + self.loose(), 0.3),
        ):
            if rng.random() < share:
                parts.append(self.box(tag, names, inner()))
        main = self.body()
        main = self.box(rng.choice(["article", "main"]), MAIN, main)
        parts.append(f"<main>{main}</main>" if rng.random() < 0.2 else f'<div class="container">{main}</div>' if rng.random() < 0.2 else main)
        for tag, names, inner, share in (
            ("", COMMENTS, lambda: "".join(rng.choice(["<p>{}</p>", "<div class=\"comment\">{}</div>", "<li>{}</li>"]).format(self.text(3, 80)) for _ in range(rng.randint(1, 5))), 0.4),
            ("form", ["form", "search", "login", "contact-form", "reply"], lambda: f"<label>{self.text(1, 3)}</label><input><p>{self.text(2, 20)}</p><button>{self.text(1, 2)}</button>", 0.3),
            ("aside", SIDEBARS, lambda: self.links(2, 6) + self.loose(), 0.4),
            ("footer", FOOTERS, lambda: "&copy; " * rng.randint(0, 1) + self.loose(), 0.9),
        ):
            if rng.random() < share:
                parts.append(self.box(tag, names, inner()))
        return f"<html><head><title>{self.text(1, 8)}</title></head><body>{''.join(parts)}</body></html>"


def labelled_pages(n: int, seed: int = 0) -> Iterator[str]:
    """Pages in which ``MARK`` stands before every piece of main text."""
    for i in range(n):
        yield _Page(random.Random(f"{seed}-{i}")).html()
