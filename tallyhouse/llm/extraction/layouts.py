"""Augment training data by rendering page text in synthetic layouts with known labels.

Only pages with clean markup can be labelled automatically. A model trained on those alone would
overfit to that markup and fail on the rest of the web, so it is also trained on sites built from
named or anonymous containers and from tables, with comments, adverts and notices around and inside
the article.
"""

from html import escape
from random import Random

# Maps each page component to its semantic tag, if any, and its common class names.
_PARTS = {
    "frame": (None, "wrapper container page layout row has-sidebar"),
    "main": ("main", "main content main-content primary"),
    "article": ("article", "post entry story article"),
    "body": (None, "entry-content post-body articleBody text"),
    "section": ("section", "section chapter block"),
    "title": ("header", "entry-header title headline"),
    "header": ("header", "header masthead site-header top"),
    "menu": ("nav", "menu navbar breadcrumbs pagination"),
    "footer": ("footer", "footer site-footer colophon bottom"),
    "sidebar": ("aside", "sidebar rail secondary"),
    "widget": ("section", "widget box panel"),
    "teaser": ("aside", "related recommended popular more-stories"),
    "advert": (None, "ad advert ad-slot sponsored promo banner"),
    "notice": (None, "cookie-banner consent notice alert modal"),
    "share": (None, "share social tags"),
    "byline": (None, "byline meta author"),
    "comments": (None, "comments discussion replies responses"),
    "comment": ("article", "comment reply item"),
    "remark": (None, "comment-content text body"),
}


def in_new_layout(text: str, seed: int) -> tuple[str, str]:
    """Generate a synthetic page from substrings of `text` and return its HTML and main text."""
    site = _SiteTemplate(text, Random(seed))
    return site.page(), "\n\n".join(site.main_blocks)


class _SiteTemplate:
    """A synthetic site with randomly sampled markup conventions."""

    def __init__(self, text: str, rng: Random):
        self._text = f"{text} " * (1 + 4_000 // len(text))
        self._random = rng
        self.main_blocks: list[str] = []
        semantic_prob, named_prob = rng.choice(
            [(0.9, 0.9), (0.9, 0.9), (0, 0.9), (0.5, 0.5), (0, 0)]
        )
        self._markup = {}
        for component, (semantic_tag, class_names) in _PARTS.items():
            tag = (
                semantic_tag if semantic_tag and self._chance(semantic_prob) else "div"
            )
            is_named = self._chance(named_prob)
            class_name = (
                rng.choice(class_names.split()) if is_named else f"c{rng.randrange(99)}"
            )
            omit_class = self._chance(
                0.6 if tag != "div" else 0.05 if named_prob else 0.3
            )
            self._markup[component] = tag, (
                "" if omit_class else f' class="{class_name}"'
            )
        self._paragraph = rng.choices(
            ["<p>{}</p>", "<div>{}</div>", "{}<br><br>"], [8, 1, 1]
        )[0]
        self._longest = rng.choice([150, 400, 900, 1_800])

    def page(self) -> str:
        headline = self._phrase(8, 80)
        title = self._random.choice(
            [headline, f"{headline} | {self._phrase(4, 15)}", ""]
        )
        body = self._fragment(headline) if self._chance(0.12) else self._body(headline)
        if self._chance(0.1):
            return body
        return f"<html><head><title>{escape(title)}</title></head><body>{body}</body></html>"

    def _fragment(self, headline: str) -> str:
        """Render main text without a page layout, possibly as short as a word or two."""
        if self._chance(0.5):
            return self._headline(headline) + self._passage(5)
        template = self._random.choice(
            ["{}", "<p>{}</p>", "<div>{}</div>", "<h1>{}</h1>"]
        )
        return self._maybe_in(
            "article", self._kept(template, self._prose(2, self._longest // 10, 0.5))
        )

    def _body(self, headline: str) -> str:
        article = self._article(headline) if self._chance(0.96) else ""
        if article:
            article += self._some(0.3, self._teaser, self._advert, self._form)
            article += self._some(0.45, self._comments)
        columns = [
            self._maybe_in("main", article),
            article and self._some(0.6, self._sidebar),
        ]
        self._random.shuffle(columns)
        header = self._some(0.7, self._header, self._menu) + self._some(
            0.3, self._notice, self._advert
        )
        footer = self._some(0.85, self._footer) + self._some(0.15, self._notice)
        if self._chance(0.1):
            if self._chance(0.6):
                header, footer = self._links(3, 16), self._blurb(
                    15, 120, "© " * self._chance(0.6)
                )
            rows = ("</td><td>".join(cells) for cells in ([header], columns, [footer]))
            return f"<table><tr><td>{'</td></tr><tr><td>'.join(rows)}</td></tr></table>"
        return self._maybe_in(
            "frame", header + self._maybe_in("frame", "".join(columns)) + footer
        )

    def _article(self, headline: str) -> str:
        rng = self._random
        header = self._headline(headline)
        if self._chance(0.2):
            body = self._passage(3) if self._chance(0.5) else ""
            sections = [
                self._box("section", self._passage(4)) for _ in range(rng.randint(1, 4))
            ]
            body += self._some(0.4, self._advert).join(sections)
        else:
            body = self._passage(rng.choice([1, 3, 6, 12, 20]))
        footer = self._some(
            0.12, self._share, self._teaser, self._comments, self._footer
        )
        content = header + self._maybe_in("body", body) + footer
        return self._box("article", content) if self._chance(0.9) else content

    def _headline(self, headline: str) -> str:
        if self._chance(0.15):
            return ""
        template = "<h1>{}</h1>" if self._chance(0.85) else "<h2>{}</h2>"
        header = self._kept(template, headline) + self._some(0.3, self._byline)
        return self._box("title", header) if self._chance(0.25) else header

    def _passage(self, max_paragraphs: int) -> str:
        rng, parts = self._random, []
        for _ in range(rng.randint(1, max_paragraphs)):
            if self._chance(0.12):
                parts.append(
                    self._kept(
                        rng.choice(["<h2>{}</h2>", "<h3>{}</h3>"]), self._phrase(5, 60)
                    )
                )
            max_len = self._longest if self._chance(0.85) else 30
            parts.append(
                self._kept(self._paragraph, self._prose(max_len // 10, max_len))
            )
            if self._chance(0.2):
                outer, inner, count, max_len = rng.choice(
                    [
                        ("<ul>{}</ul>", "<li>{}</li>", rng.randint(2, 5), 120),
                        ("<ol>{}</ol>", "<li>{}</li>", rng.randint(2, 5), 120),
                        (
                            "<blockquote>{}</blockquote>",
                            rng.choice(["<p>{}</p>", "{}"]),
                            1,
                            300,
                        ),
                        ("<pre>{}</pre>", "<code>{}</code>", 1, 300),
                        (
                            "<figure><img>{}</figure>",
                            "<figcaption>{}</figcaption>",
                            1,
                            90,
                        ),
                        (
                            "<table><tr>{}</tr></table>",
                            "<td>{}</td>",
                            rng.randint(2, 5),
                            30,
                        ),
                    ]
                )
                items = [
                    self._kept(inner, self._prose(4, max_len, 0.5))
                    for _ in range(count)
                ]
                parts.append(outer.format("".join(items)))
            parts.append(self._some(0.05, self._advert))
            parts.append(self._some(0.025, self._teaser, self._form, self._notice))
        return "".join(parts)

    def _header(self) -> str:
        template = self._random.choice(["<h1>{}</h1>", "<div>{}</div>", "{}"])
        brand = template.format(
            self._link(4, 20) if self._chance(0.6) else self._filler(4, 20)
        )
        tagline = f"<p>{self._filler(15, 90)}</p>" * self._chance(0.4)
        return self._box("header", brand + tagline + self._some(0.5, self._menu))

    def _menu(self) -> str:
        return self._box("menu", self._links(3, 16))

    def _share(self) -> str:
        return self._box("share", self._links(3, 12))

    def _teaser(self) -> str:
        return self._box("teaser", self._heading() + self._links(15, 80))

    def _byline(self) -> str:
        return self._box("byline", f"{self._filler(3, 20)} {self._link(6, 20)}")

    def _advert(self) -> str:
        return self._box("advert", self._blurb(15, 200))

    def _notice(self) -> str:
        return self._box("notice", self._blurb(50, 350) + "<button>OK</button>")

    def _form(self) -> str:
        label = f"<label>{self._filler(5, 40)}</label><input>"
        return f"<form>{self._heading()}{self._blurb(20, 160) * self._chance(0.6)}{label}</form>"

    def _footer(self) -> str:
        legal = self._blurb(15, 250, "© " * self._chance(0.6))
        return self._box("footer", self._links(4, 20) * self._chance(0.5) + legal)

    def _sidebar(self) -> str:
        def render_widget() -> str:
            content = self._links(8, 60) if self._chance(0.55) else self._blurb(40, 450)
            return self._maybe_in("widget", self._heading() + content)

        return self._box(
            "sidebar",
            "".join(render_widget() for _ in range(self._random.randint(1, 3))),
        )

    def _comments(self) -> str:
        rng = self._random
        author_template = rng.choice(
            ["<div>{}</div>", "<p><b>{}</b></p>", "<span>{}</span>", "<h4>{}</h4>", ""]
        )
        max_len = rng.choice([120, 300, 700])
        is_wrapped = self._chance(0.3)
        is_list = self._chance(0.25)

        def render_comment() -> str:
            author = (
                self._link(4, 20) if self._chance(0.3) else escape(self._phrase(4, 35))
            )
            body = "".join(
                f"<p>{self._filler(20, max_len)}</p>"
                for _ in range(rng.choice([1, 1, 2]))
            )
            entry = author_template.format(author) + (
                self._box("remark", body) if is_wrapped else body
            )
            return f"<li>{entry}</li>" if is_list else self._box("comment", entry)

        thread = "".join(render_comment() for _ in range(rng.randint(1, 7)))
        thread = f"<ol>{thread}</ol>" if is_list else thread
        return self._box(
            "comments", self._heading() + thread + self._some(0.3, self._form)
        )

    def _heading(self) -> str:
        tag = self._random.choice(["h2", "h3", "h4"])
        return f"<{tag}>{escape(self._phrase(5, 25))}</{tag}>" * self._chance(0.65)

    def _blurb(self, min_len: int, max_len: int, prefix: str = "") -> str:
        link = f" {self._link(4, 20)}" * self._chance(0.35)
        text = prefix + self._filler(min_len, max_len) + link
        return f"<p>{text}</p>" if self._chance(0.55) else text

    def _links(self, min_len: int, max_len: int) -> str:
        links = [
            self._link(min_len, max_len) for _ in range(self._random.randint(2, 6))
        ]
        return (
            " | ".join(links)
            if self._chance(0.3)
            else f"<ul><li>{'<li>'.join(links)}</ul>"
        )

    def _link(self, min_len: int, max_len: int) -> str:
        return f'<a href="/">{escape(self._phrase(min_len, max_len))}</a>'

    def _kept(self, template: str, text: str) -> str:
        """Record `text` as a main-text block and render it, occasionally with a leading link."""
        self.main_blocks.append(text)
        link_end = self._random.randint(0, min(len(text) // 2, 40)) * self._chance(0.2)
        return template.format(
            f'<a href="/">{escape(text[:link_end])}</a>{escape(text[link_end:])}'
        )

    def _box(self, component: str, content: str) -> str:
        tag, attributes = self._markup[component]
        return f"<{tag}{attributes}>{content}</{tag}>"

    def _maybe_in(self, component: str, content: str) -> str:
        return self._box(component, content) if self._chance(0.5) else content

    def _some(self, probability: float, *renderers) -> str:
        return "".join(render() for render in renderers if self._chance(probability))

    def _filler(self, min_len: int, max_len: int) -> str:
        return escape(self._prose(min_len, max_len, 0.8))

    def _prose(self, min_len: int, max_len: int, period_prob: float = 0.9) -> str:
        return self._phrase(min_len, max_len) + "." * self._chance(period_prob)

    def _phrase(self, min_len: int, max_len: int) -> str:
        length = self._random.randint(min_len, max_len)
        start = self._random.randrange(len(self._text) - length)
        return self._text[start : start + length].strip()

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
