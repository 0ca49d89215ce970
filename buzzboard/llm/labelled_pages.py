"""Labelled web pages for training the main-text model.

Pages are composed from common page layouts, since what tells an article from the rest of
a page is where it stands and how it is marked up. The text in them is made up. Elements
with the attribute ``data-main`` hold the main text; the attribute is a label, not an input.
"""

from __future__ import annotations

import random

#: Elements that hold an article, as a tag with its attributes.
ARTICLE_BOXES = (
    "article", "article", "main", "section class=story", "div class=content", "div id=content",
    "div class=post-body", "div class=entry-content", "div class=article-text", "div id=main",
    "div itemprop=articleBody", "td class=text", "div class=page-content", "div",
)
#: Elements around an article, by what they hold: links, short labels or whole sentences.
LINK_BOXES = (
    "nav", "nav class=menu", "div class=menu", "div id=navigation", "ul class=breadcrumb",
    "header", "div class=top-links", "div class=pagination", "div class=related", "aside",
    "div class=tags", "div class=share", "div class=social", "footer", "div class=footer-links",
)
SENTENCE_BOXES = (
    "div class=ad", "div class=ads", "div class=advert", "div class=banner", "div class=promo",
    "div class=sponsored", "aside", "aside class=sidebar", "div class=sidebar", "div class=widget",
    "div class=cookie-notice", "div class=consent", "div class=notice", "div role=alert",
    "div class=popup", "div class=newsletter", "div class=subscribe", "form", "form class=search",
    "section class=comments", "div id=comments", "div class=comment", "ol class=comment-list",
    "div class=replies", "footer", "div class=footer", "div id=footer", "div class=copyright",
    "header", "header class=site-header", "div class=header",
)


def _sentence(rng: random.Random, words: int) -> str:
    made = ["".join(rng.choice("aeiounrstlmdk") for _ in range(rng.randint(1, 9)))
            for _ in range(words)]
    return " ".join(made).capitalize() + rng.choice("....?!")


def _box(spec: str, inner: str, main: bool = False) -> str:
    tag = spec.split(" ")[0]
    return f"<{spec}{' data-main=1' if main else ''}>{inner}</{tag}>"


def _links(rng: random.Random) -> str:
    items = [f'<a href="/x">{_sentence(rng, rng.randint(1, 4))[:-1]}</a>'
             for _ in range(rng.randint(2, 7))]
    return "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>" if rng.random() < 0.7 \
        else " | ".join(items)


def _sentences(rng: random.Random) -> str:
    texts = [" ".join(_sentence(rng, rng.randint(1, 14)) for _ in range(rng.randint(1, 4)))
             for _ in range(rng.randint(1, 4))]
    form = rng.choice(("{}", "<p>{}</p>", "<div>{}</div>", "<li>{}</li>"))
    sign = "&copy; " if rng.random() < 0.2 else ""
    return sign + "".join(form.format(t) for t in texts)


def _article(rng: random.Random) -> str:
    title = f"<h1>{_sentence(rng, rng.randint(1, 12))[:-1]}</h1>"
    parts = [f"<header>{title}</header>" if rng.random() < 0.2 else title]
    for _ in range(rng.randint(1, 12)):
        text = " ".join(_sentence(rng, rng.randint(1, 25)) for _ in range(rng.randint(1, 6)))
        parts.append(rng.choices(
            (f"<p>{text}</p>", f"<p>{text} <a href='/y'>{_sentence(rng, 3)}</a> {text}</p>",
             f"<h2>{_sentence(rng, 4)[:-1]}</h2>", f"<blockquote>{text}</blockquote>",
             f"<ul><li>{text}</li><li>{_sentence(rng, 5)}</li></ul>", f"<pre>{text}</pre>",
             f"<table><tr><td>{_sentence(rng, 2)}</td><td>{text}</td></tr></table>"),
            (60, 10, 8, 4, 6, 2, 3))[0])
    return "".join(parts)


def labelled_page(rng: random.Random) -> str:
    """One page with an article and what commonly stands before, in and after it."""
    around = lambda: (_box(rng.choice(LINK_BOXES), _links(rng)) if rng.random() < 0.5
                      else _box(rng.choice(SENTENCE_BOXES), _sentences(rng)))
    several = lambda most: "".join(around() for _ in range(rng.randint(0, most)))
    article = f"<div data-main=1>{_article(rng)}</div>"
    if rng.random() < 0.3:  # Something foreign inside the article's own element.
        article = rng.choice((article + around(), around() + article))
    return f"<body>{several(4)}{_box(rng.choice(ARTICLE_BOXES), article)}{several(4)}</body>"


def labelled_pages(count: int = 300, seed: int = 5) -> list[str]:
    rng = random.Random(seed)
    return [labelled_page(rng) for _ in range(count)]
