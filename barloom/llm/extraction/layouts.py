"""Synthetic pages in common layouts with known main text, for training without labelled data.

The model uses text lengths rather than words, so all generated text is filler.
"""

import re
from random import Random

from barloom.llm.extraction.markup import HINT_WORDS

_ARTICLE, _OTHER = "x", "o"
# The tag used for each section type on pages with semantic markup.
_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
# Paragraph markup templates and their sampling weights.
_PARAGRAPH_TEMPLATE_WEIGHTS = {
    "<p>{}</p>": 16,
    "<div>{}</div>": 2,
    "{}<br>": 2,
    "<div><p>{}</p></div>": 1,
    "<section><div><p>{}</p></div></section>": 1,
}


def generate_synthetic_pages(count: int, seed: int = 0) -> list[tuple[str, str]]:
    """Return ``count`` pairs of page HTML and main text."""
    rng = Random(seed)
    pages = (_PageGenerator(rng).page() for _ in range(count))
    return [(page, " ".join(re.findall(rf"\b{_ARTICLE}+\b", page))) for page in pages]


class _PageGenerator:
    """Generates one random page that uses semantic tags, descriptive class names, or neither."""

    def __init__(self, rng: Random):
        self._random = rng
        self._style = rng.choices(("semantic", "named", "bare"), (4, 4, 2))[0]
        # The fraction of sections generated without hints. Always 0 inside the article.
        self._unnamed = 0
        self._marks_content = self._chance(0.8)
        self._links_in_prose = rng.choice((0, 1, 1, 1, 1, 8))
        self._paragraph_form = rng.choices(
            list(_PARAGRAPH_TEMPLATE_WEIGHTS), _PARAGRAPH_TEMPLATE_WEIGHTS.values()
        )[0]

    def page(self) -> str:
        middle = self._article()
        self._unnamed = self._random.choice((0, 0, 0.3, 0.7))
        middle += self._some(0.25, self._advert, self._links_box, self._comments)
        middle += self._some(0.05, self._sentence)
        if self._chance(0.4):
            middle = self._part(
                "content", self._some(0.3, self._menu) + middle, tag="main"
            )
        use_table_layout = self._chance(0.12)
        columns = [
            middle,
            self._some(0.5, self._sidebar)
            or (self._links() if use_table_layout else ""),
        ]
        middle = ("<td>" if use_table_layout else "").join(
            columns[:: self._random.choice((1, 1, -1))]
        )
        if not use_table_layout and self._chance(0.3):
            class_names = ("row", "row", "sidebar-right", "content-sidebar-wrap")
            middle = f'<div class="{self._random.choice(class_names)}">{middle}</div>'
        top = self._some(0.5, self._header, self._menu, self._advert, self._notice)
        bottom = self._some(0.2, self._form, self._advert, self._comments)
        bottom += self._some(0.85, self._footer) + self._some(0.1, self._notice)
        body = top + middle + bottom
        if use_table_layout and self._chance(0.5):
            body = f"{top}<table><tr><td>{middle}</table>{bottom}"
        elif use_table_layout:
            rows = (
                top or self._text(_OTHER, 20, 0.5),
                middle,
                bottom or self._sentence(),
            )
            body = f"<table>{''.join(f'<tr><td>{row}</tr>' for row in rows)}</table>"
        for _ in range(self._random.choice((0, 0, 0, 1, 1, 3))):
            body = f"<div>{body}</div>"
        return f"<form>{body}</form>" if self._chance(0.04) else body

    def _article(self) -> str:
        blocks = [self._paragraph(_ARTICLE)]
        for _ in range(int(self._random.lognormvariate(1.2, 1.1))):
            blocks.append(self._article_block())
            if self._style != "bare":
                boilerplate_factories = (
                    self._advert,
                    self._links_box,
                    self._form,
                    self._notice,
                )
                blocks.append(self._some(0.025, *boilerplate_factories))
        split_index = (
            self._random.randint(1, len(blocks)) if self._chance(0.08) else len(blocks)
        )
        body = "".join(blocks[:split_index])
        continuation = "".join(blocks[split_index:])
        if self._style == "bare" or not self._marks_content:
            body, continuation = body + continuation, ""
        continuation = continuation and self._some(0.7, self._advert) + self._part(
            "content", continuation
        )
        if self._chance(0.3):
            body = (
                self._part("content", body)
                if self._chance(0.6)
                else f"<div>{body}</div>"
            )
        tag = self._random.choice(("h1", "h1", "h1", "h1", "h2"))
        title = self._text(_ARTICLE, 40, 0.9)
        title = f"<a>{title}</a>" if self._chance(0.15) else title
        headline = f"<{tag}>{title}</{tag}>" if self._chance(0.82) else ""
        if self._chance(0.05):
            return headline + body + continuation
        if self._style != "bare":
            headline += self._some(0.15, self._byline)
            if self._chance(0.25):
                headline = self._part(
                    "header", headline, also="content", also_chance=0.5
                )
            body += self._some(
                0.12, self._byline, self._links_box, self._footer, self._comments
            )
        misleading_hint = self._random.choice(("social", "comments", "sidebar"))
        return (
            self._part("content", headline + body, tag="article", also=misleading_hint)
            + continuation
        )

    def _article_block(self) -> str:
        def make_short_text() -> str:
            return self._text(_ARTICLE, 30)

        def make_row() -> str:
            return self._repeat("td", make_short_text, 4)

        factory_weights = {
            lambda: self._paragraph(_ARTICLE): 24,
            lambda: f"<h2>{make_short_text()}</h2>": 2,
            lambda: f"<ul>{self._repeat('li', make_short_text, 6)}</ul>": 2,
            lambda: f"<blockquote>{self._paragraph(_ARTICLE)}</blockquote>": 1,
            lambda: f"<pre>{self._text(_ARTICLE, 150)}</pre>": 1,
            lambda: f"<table>{self._repeat('tr', make_row, 4)}</table>": 1,
            lambda: f"<figure><img><figcaption>{make_short_text()}</figcaption></figure>": 1,
            lambda: f"<section><h2>{make_short_text()}</h2>{self._paragraph(_ARTICLE)}</section>": 2,
            lambda: f"<div>{self._text(_ARTICLE, 200)}</div>": 2,
            lambda: f"{self._text(_ARTICLE, 200)}<br>": 1,
        }
        return self._random.choices(list(factory_weights), factory_weights.values())[
            0
        ]()

    def _paragraph(self, fill_char: str) -> str:
        text = self._text(fill_char, 200 if self._chance(0.8) else 15)
        for _ in range(sum(self._chance(0.3) for _ in range(self._links_in_prose))):
            text += f" <a>{self._text(fill_char, 15)}</a> {self._text(fill_char, 25)}"
        return self._paragraph_form.format(
            f"<b>{text}</b>" if self._chance(0.15) else text
        )

    def _header(self) -> str:
        tag = self._random.choice(("div", "p", "h1"))
        site_name = self._link() if self._chance(0.5) else self._text(_OTHER, 20)
        extras = self._some(0.4, self._sentence, self._menu)
        return self._part("header", f"<{tag}>{site_name}</{tag}>{extras}")

    def _menu(self) -> str:
        return self._part("menu", self._links())

    def _sidebar(self) -> str:
        factories = (
            self._links_box,
            self._advert,
            self._prose,
            self._form,
            self._teasers,
        )
        widgets = self._some(0.5, *factories)
        return self._part("sidebar", widgets or self._links())

    def _links_box(self) -> str:
        section_type = self._random.choice(("sidebar", "social"))
        return self._part(section_type, self._some(0.6, self._heading) + self._links())

    def _teasers(self) -> str:
        tag = "article" if self._style == "semantic" else "div"
        return self._repeat(
            tag, lambda: f"<h3>{self._link()}</h3>{self._sentence()}", 4
        )

    def _advert(self) -> str:
        factories = [self._link, lambda: self._text(_OTHER, 60), self._prose]
        return self._part("advert", self._random.choice(factories)())

    def _notice(self) -> str:
        return self._part(
            "notice", self._prose() + self._some(0.4, self._button, self._link)
        )

    def _byline(self) -> str:
        return self._part("social", self._text(_OTHER, 25))

    def _form(self) -> str:
        fields = f"<label>{self._text(_OTHER, 15)}</label><input>{self._button()}"
        inner_html = self._some(0.4, self._heading, self._prose) + fields
        return (
            self._part("form", inner_html)
            if self._style == "named"
            else f"<form>{inner_html}</form>"
        )

    def _comments(self) -> str:
        def make_comment() -> str:
            body = self._paragraph(_OTHER) + self._some(
                0.2, lambda: self._paragraph(_OTHER)
            )
            body = self._part("content", body) if wrap_as_content else body
            return self._part(
                section_type,
                author_template.format(self._text(_OTHER, 10, 0.5)) + body,
                tag=tag,
            )

        section_type = self._random.choice(("comments", "comments", None))
        tag = self._random.choice(("article", "li", None, None))
        author_template = self._random.choice(
            ("", "<b>{}</b>", "<div>{}</div>", "<div><a>{}</a></div>")
        )
        wrap_as_content = self._chance(0.15)
        thread = "".join(
            make_comment() for _ in range(self._random.choice((1, 2, 3, 5, 14)))
        )
        return self._part("comments", self._some(0.6, self._heading) + thread)

    def _footer(self) -> str:
        inner_html = self._some(0.4, self._links, self._prose) or self._text(_OTHER, 70)
        return self._part("footer", inner_html)

    def _links(self) -> str:
        if self._chance(0.7):
            return f"<ul>{self._repeat('li', self._link, 8)}</ul>"
        return " | ".join(self._link() for _ in range(self._random.randint(2, 8)))

    def _link(self) -> str:
        return f"<a>{self._text(_OTHER, 12)}</a>"

    def _heading(self) -> str:
        return f"<h3>{self._text(_OTHER, 15, 0.5)}</h3>"

    def _button(self) -> str:
        return f"<button>{self._text(_OTHER, 8, 0.4)}</button>"

    def _sentence(self) -> str:
        return f"<p>{self._text(_OTHER, 60, 0.5)}</p>"

    def _prose(self) -> str:
        """Generate boilerplate text, which is article-like only if markup can distinguish it."""
        if self._style == "bare" or self._chance(0.4):
            return self._sentence()
        return "".join(
            self._paragraph(_OTHER) for _ in range(self._random.randint(1, 3))
        )

    def _part(
        self,
        section_type: str | None,
        inner_html: str,
        tag: str | None = None,
        also: str = "content",
        also_chance: float = 0.08,
    ) -> str:
        """Wrap a section in the page's markup style, sometimes adding a class hint for ``also``."""
        is_marked = (
            self._marks_content
            if section_type == "content"
            else not self._chance(self._unnamed)
        )
        if not is_marked:
            return f"<div>{inner_html}</div>"
        tag = tag or _SEMANTIC_TAGS.get(section_type)
        use_semantic_tag = (
            self._style == "semantic" and tag is not None and self._chance(0.9)
        )
        tag = (
            tag if use_semantic_tag else self._random.choice(("div", "div", "section"))
        )
        if (
            section_type
            and self._style != "bare"
            and self._chance(0.4 if use_semantic_tag else 1)
        ):
            hints = (
                (section_type, also) if self._chance(also_chance) else (section_type,)
            )
            class_names = " ".join(
                self._random.choice(HINT_WORDS[hint].split()) for hint in hints
            )
            return f'<{tag} class="{class_names}">{inner_html}</{tag}>'
        return f"<{tag}>{inner_html}</{tag}>"

    def _repeat(self, tag: str, factory, max_count: int) -> str:
        return "".join(
            f"<{tag}>{factory()}</{tag}>"
            for _ in range(self._random.randint(1, max_count))
        )

    def _some(self, probability: float, *factories) -> str:
        shuffled = self._random.sample(factories, len(factories))
        return "".join(factory() for factory in shuffled if self._chance(probability))

    def _text(self, fill_char: str, median_length: int, sigma: float = 1.0) -> str:
        return fill_char * (
            1 + int(median_length * self._random.lognormvariate(0, sigma))
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
