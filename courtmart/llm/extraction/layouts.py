"""Generate synthetic labelled pages in common layouts, for training without hand-labelled data.

Labels derived from a crawl's markup only cover the pages that are already easy to extract. These
pages are built from components with known roles, filled with random words, in three markup styles:
semantic tags, descriptive class names and anonymous divs.
"""

import random
from collections.abc import Callable

# Maps each role to its semantic tag and the class names that can be used instead.
_MARKUP = {
    "menu": ("nav", "menu navbar breadcrumbs"),
    "header": ("header", "header masthead top-bar"),
    "footer": ("footer", "footer site-footer legal"),
    "sidebar": ("aside", "sidebar related widget share-tools"),
    "notice": ("dialog", "cookie-banner notice consent"),
    "advert": ("aside", "ad advert sponsored promo"),
    "form": ("form", "newsletter search login"),
    "comments": ("section class=comments", "comments discussion comment-list"),
    "byline": ("p class=meta", "byline post-meta author"),
    "article": ("article", "post story entry"),
    "body": ("div", "content entry-content article-body"),
    "section": ("section", "chapter part"),
    "frame": ("main", "page wrapper main sidebar-layout"),
}
_PARAGRAPH_TEMPLATE_WEIGHTS = {
    "<p>{}</p>": 12,
    "<div>{}</div>": 3,
    "{}<br><br>": 2,
    "<div><p>{}</p></div>": 1,
}
_MARKUP_STYLES = (
    ["tags"],
    ["names"],
    ["anonymous"],
    ["tags", "names"],
    ["tags", "names", "anonymous"],
)


def generate_synthetic_pages(count: int, seed: int = 0) -> list[tuple[str, str]]:
    """Generate ``count`` pages as (HTML, main text) pairs."""
    rng = random.Random(seed)
    return [_PageGenerator(rng).page() for _ in range(count)]


class _PageGenerator:
    """Generates one page and records the text of its article blocks in ``main``."""

    def __init__(self, rng: random.Random) -> None:
        self.rng = rng
        self.dialects = rng.choice(_MARKUP_STYLES)
        self.paragraph = rng.choices(
            list(_PARAGRAPH_TEMPLATE_WEIGHTS), _PARAGRAPH_TEMPLATE_WEIGHTS.values()
        )[0]
        self.main: list[str] = []

    def page(self) -> tuple[str, str]:
        site_name = self.words(1, 3)
        title = self.words(1, 12)
        logo = self.rng.choice(
            ["<h1><a>{}</a></h1>", "<div>{}</div>", "<a>{}</a>"]
        ).format(site_name)
        header = self.part("header", logo + self.some(0.4, self.teaser, self.menu))
        top = self.some(0.5, lambda: header, self.menu, self.notice, self.advert)
        article = self.article(title) if self.chance(0.95) else ""
        columns = [
            article + self.some(0.4, self.comments, self.form),
            self.some(0.6, self.sidebar),
        ]
        self.rng.shuffle(columns)
        layouts = [
            "{}{}",
            self.part("frame", "{}{}"),
            "<table><tr><td>{}<td>{}</table>",
        ]
        middle = self.rng.choices(layouts, [4, 4, 1])[0].format(*columns)
        body = (
            top
            + middle
            + self.some(0.3, self.advert, self.notice)
            + self.some(0.9, self.footer)
        )
        body = f"<form>{body}</form>" if self.chance(0.05) else body
        page_title = self.rng.choice(
            [title, title, f"{title} - {site_name}", site_name, ""]
        )
        return f"<title>{page_title}</title><body>{body}", "\n\n".join(self.main)

    def article(self, title: str) -> str:
        heading = ""
        if self.chance(0.9):
            heading_tag = self.rng.choices(["h1", "h2"], [6, 1])[0]
            heading = f"<{heading_tag}>{self.keep(title)}</{heading_tag}>" + self.some(
                0.3, self.byline
            )
            heading = self.part("header", heading) if self.chance(0.2) else heading
        if self.chance(0.2):
            section_template = self.part("section", "{}")
            body = self.several(
                2, 4, lambda: section_template.format(self.several(1, 5, self.passage))
            )
        else:
            body = self.prose() + self.several(
                0, self.rng.choice([1, 6, 16]), self.passage
            )
        body = self.part("body", body) if self.chance(0.4) else body
        if self.chance(0.2):
            return heading + self.rng.choice([body, self.part("article", body)])
        trailing_boilerplate = self.some(0.1, self.comments, self.sidebar, self.footer)
        return self.part("article", heading + body + trailing_boilerplate)

    def passage(self) -> str:
        def render_element(tag: str, max_words: int) -> str:
            return f"<{tag}>{self.keep(self.words(1, max_words) + self.rng.choice(['', '.']))}</{tag}>"

        def render_row() -> str:
            return f"<tr>{render_element('th', 2)}{render_element('td', 6)}"

        renderer_weights = {
            self.prose: 24,
            lambda: render_element(self.rng.choice(["h2", "h3"]), 8) + self.prose(): 3,
            lambda: f"<ul>{self.several(2, 5, lambda: render_element('li', 20))}</ul>": 2,
            lambda: f"<blockquote>{render_element('p', 40)}</blockquote>": 1,
            lambda: render_element(self.rng.choice(["pre", "blockquote"]), 40): 1,
            lambda: f"<figure><img>{render_element('figcaption', 12)}</figure>": 1,
            lambda: f"<dl>{render_element('dt', 3)}{render_element('dd', 20)}</dl>": 0.5,
            lambda: f"<table>{self.several(2, 3, render_row)}</table>": 1,
            lambda: self.rng.choice(
                [self.advert, self.form, self.related, self.notice]
            )(): 3,
        }
        return self.rng.choices(list(renderer_weights), renderer_weights.values())[0]()

    def prose(self) -> str:
        text = self.words(1, self.rng.choice([2, 20, 70, 70]))
        punctuation = "." * self.chance(0.8)
        link_text = self.words(1, 8) if self.chance(0.25) else ""
        self.keep(f"{text} {link_text}".strip() + punctuation)
        html = text + (link_text and f" <a>{link_text}</a>") + punctuation
        return self.paragraph.format(f"<b>{html}</b>" if self.chance(0.1) else html)

    def teaser(self) -> str:
        return f"<p>{self.words(4, 50)}.{self.some(0.4, self.link)}</p>"

    def link(self) -> str:
        return f" <a>{self.words(1, self.rng.choice([2, 9]))}</a>"

    def links(self) -> str:
        if self.chance(0.3):
            return self.several(2, 7, self.link)
        return f"<ul>{self.several(2, 7, lambda: '<li>' + self.link())}</ul>"

    def heading(self) -> str:
        return self.some(0.7, lambda: f"<h3>{self.words(1, 3)}</h3>")

    def blurb(self) -> str:
        inline_html = f"{self.words(2, 30)}.{self.some(0.5, self.link)}"
        return self.teaser() if self.chance(0.4) else inline_html

    def menu(self) -> str:
        return self.part("menu", self.links())

    def byline(self) -> str:
        return self.part("byline", self.words(2, 6) + self.some(0.5, self.link))

    def notice(self) -> str:
        return self.part("notice", self.blurb())

    def advert(self) -> str:
        return self.part("advert", self.blurb())

    def form(self) -> str:
        field = f"<div><label>{self.words(1, 3)}</label><input></div>"
        return self.part("form", self.heading() + self.blurb() + field)

    def related(self) -> str:
        return self.part("sidebar", self.heading() + self.links())

    def sidebar(self) -> str:
        teasers = self.several(0, 3, self.teaser)
        return self.part(
            "sidebar", self.heading() + teasers + self.some(0.7, self.links)
        )

    def footer(self) -> str:
        return self.part(
            "footer", self.some(0.4, self.links, self.teaser) + self.blurb()
        )

    def comments(self) -> str:
        comment_template = self.part(
            "comments", self.rng.choice(["<div>{}</div>{}", "<b>{}</b>{}", "{1}"])
        )
        thread = self.several(
            1, 8, lambda: comment_template.format(self.words(1, 4), self.teaser())
        )
        return self.part("comments", self.heading() + thread)

    def part(self, role: str, content: str) -> str:
        tag, class_names = _MARKUP[role]
        start_tag = {
            "tags": tag,
            "names": f"div class={self.rng.choice(class_names.split())}",
            "anonymous": self.rng.choice(
                ["div", f"div class=c{self.rng.randrange(999)}"]
            ),
        }[self.rng.choice(self.dialects)]
        return f"<{start_tag}>{content}</{start_tag.split()[0]}>"

    def keep(self, text: str) -> str:
        self.main.append(text)
        return text

    def words(self, min_words: int, max_words: int) -> str:
        lengths = self.rng.choices(
            range(1, 5), k=self.rng.randint(min_words, max_words)
        )
        return " ".join(self.rng.randbytes(length).hex() for length in lengths)

    def several(self, min_count: int, max_count: int, render: Callable[[], str]) -> str:
        return "".join(render() for _ in range(self.rng.randint(min_count, max_count)))

    def some(self, probability: float, *renderers: Callable[[], str]) -> str:
        return "".join(render() for render in renderers if self.chance(probability))

    def chance(self, probability: float) -> bool:
        return self.rng.random() < probability
