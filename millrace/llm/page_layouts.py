"""Generate synthetic labelled training pages in common web layouts.

Crawled pages are unlabelled, and labels can be inferred from markup only for well-structured ones.
Synthetic pages cover the harder cases: sections identifiable only by class name or structure, ads
inside the article, and comment threads longer than the article. The model uses no lexical features,
so the text is a placeholder.
"""

import random

from pyspark.sql import DataFrame, SparkSession

from millrace.llm.dom import LABEL_ATTRIBUTE
from millrace.operators.frames import create_small_df

_CONTENT, _BOILERPLATE = (f' {LABEL_ATTRIBUTE}="{label}"' for label in ("yes", "no"))


def generate_labelled_pages(spark: SparkSession, n_pages: int = 600) -> DataFrame:
    """Return a deterministic DataFrame of labelled pages in an ``html`` column."""
    return create_small_df(
        spark,
        [(generate_labelled_page(seed),) for seed in range(n_pages)],
        "html string",
    )


def generate_labelled_page(seed: int) -> str:
    """Generate the HTML for one labelled page."""
    return _Layout(seed).page()


class _Layout(random.Random):
    """A random page generator that marks sections by semantic tag, by class name, or not at all."""

    def page(self) -> str:
        self.habit = self.choice(["tags", "names", "none"])
        header = self.some(self.notice, self.site_header, self.menu, self.advert)
        extras = self.some(self.advert, self.comments, self.form, self.sidebar)
        footer = self.some(self.footer, self.notice)
        variant = self.random()
        if variant < 0.05:
            return f"<body{_CONTENT}>{self.choice([self.filler, self.paragraph, self.story])()}"
        if variant < 0.1 and self.habit != "none":
            return f"<body>{header}{extras}{footer}"
        if variant < 0.2 and self.habit != "none":
            return f"<body{_CONTENT}>{header}{self.story()}{extras}{footer}"
        if variant < 0.3:
            return f"<body>{self.grid()}"
        main = self.some(self.sidebar, odds=0.25) + self.article() + extras
        return f"<body>{self.wrapped(header + self.wrapped(main, 'main') + footer, 'form')}"

    def grid(self) -> str:
        """Generate a table-based layout with the article in one cell."""

        def make_cell() -> str:
            return f"<td>{self.choice([self.links(), self.filler(15), self.advert()])}</td>"

        content_row = f"{self.some(make_cell)}<td{_CONTENT}>{self.story()}</td>{self.some(make_cell)}"
        return f"<table><tr>{self.some(make_cell)}<tr>{content_row}<tr>{self.some(make_cell)}</table>"

    def article(self) -> str:
        tag = self.choice(["article", "article", "main"])
        return self.part(tag, "post", self.story(), _CONTENT)

    def story(self) -> str:
        tag = self.choice(["h1", "h1", "h1", "h2", None])
        title = f"<{tag}>{self.filler(8)}</{tag}>" if tag else ""
        if tag == "h1" and self.habit != "none" and self.random() < 0.3:
            title = f'<header class="post-header">{title}</header>'
        blocks = [self.paragraph() for _ in range(self.choice([1, 1, 2, 4, 8]))]
        builders = [
            self.subheading,
            self.items,
            self.table,
            self.quotation,
            self.section,
            self.menu,
        ]
        if self.habit != "none":
            builders += [
                self.advert,
                self.form,
                self.sidebar,
                self.comments,
                self.footer,
            ]
        blocks += [build() for build in builders if self.random() < 0.15]
        self.shuffle(blocks)
        body = "".join(blocks)
        if self.random() < 0.25:
            body = self.without_paragraphs()
        return title + (
            self.part("div", "content", body, "") if self.random() < 0.3 else body
        )

    def without_paragraphs(self) -> str:
        """Generate body text as ``<div>`` blocks, ``<br>``-separated lines or list items."""
        templates = [
            ("{}", "<div>{}</div>"),
            ("{}", "{}<br>"),
            ("<ul>{}</ul>", "<li>{}"),
        ]
        wrapper, item = self.choice(templates)
        lengths = self.choices([3, 40, 150, 150], k=self.randint(2, 8))
        return wrapper.format(
            "".join(item.format(self.filler(max_words)) for max_words in lengths)
        )

    def paragraph(self) -> str:
        link = f"<a>{self.filler(4)}</a>" if self.random() < 0.3 else ""
        return f"<p>{self.filler(self.choice([3, 40, 150]))}{link}</p>"

    def subheading(self) -> str:
        return f"<h2>{self.filler(6)}</h2>"

    def section(self) -> str:
        return (
            f"<section>{self.subheading()}{self.repeated('<p>{}</p>', 100)}</section>"
        )

    def items(self) -> str:
        return f"<ul>{self.repeated('<li>{}</li>', 15)}</ul>"

    def table(self) -> str:
        return f"<table>{self.repeated('<tr><td>{0}</td><td>{0}</td></tr>', 4)}</table>"

    def quotation(self) -> str:
        return f"<blockquote>{self.paragraph()}</blockquote>"

    def links(self) -> str:
        link_list = f"<ul>{self.repeated('<li><a>{}</a></li>', 5)}</ul>"
        return self.choice([link_list, self.repeated("<a>{}</a> | ", 2)])

    def menu(self) -> str:
        return self.part("nav", "menu", self.links())

    def site_header(self) -> str:
        tag = self.choice(["div", "p"] if self.habit == "none" else ["div", "p", "h1"])
        site_name = f"<{tag}>{self.filler(5)}</{tag}>"
        return self.part("header", "header", site_name + self.some(self.menu))

    def notice(self) -> str:
        return self.part(
            "div", "cookie-notice", f"<p>{self.filler(30)}</p><button>OK</button>"
        )

    def advert(self) -> str:
        tag = self.choice(["div", "div", "p", "span"])
        return self.part(
            tag, "ad", self.choice(["{}", "{}", "<a>{}</a>"]).format(self.filler(20))
        )

    def form(self) -> str:
        fields = f"<p>{self.filler(15)}</p><label>{self.filler(3)}</label><button>OK</button>"
        return f"<form{_BOILERPLATE}>{fields}</form>"

    def sidebar(self) -> str:
        tag = "article" if self.habit == "tags" else "div"
        teasers = self.repeated(
            f"<{tag}><h3><a>{self.filler(6)}</a></h3><p>{{}}</p></{tag}>", 30
        )
        inner_html = self.choice(
            [self.links(), teasers, f"<p>{self.filler(40)}</p>{self.links()}"]
        )
        return self.part("aside", "sidebar", self.subheading() + inner_html)

    def comments(self) -> str:
        tag = self.choice(["div", "li", "article" if self.habit == "tags" else "div"])
        author = self.choice(["<a>{}</a>", "<b>{}</b>"]).format(self.filler(2))
        max_words = 60 if self.habit == "none" else 150
        posts = self.repeated(f"<{tag}>{author}<p>{{}}</p></{tag}>", max_words)
        return self.part("section", "comments", self.some(self.subheading) + posts)

    def footer(self) -> str:
        text = self.choice(["{}", "<p>{}</p>"]).format(self.filler(25))
        return self.part("footer", "footer", text + self.some(self.links))

    def part(
        self, tag: str, name: str, inner_html: str, label: str = _BOILERPLATE
    ) -> str:
        if self.habit == "none":
            return f"<div{label}>{inner_html}</div>"
        if tag in ("div", "section", "p", "span"):
            return f'<{tag} class="{name}"{label}>{inner_html}</{tag}>'
        if self.habit == "tags":
            return f"<{tag}{label}>{inner_html}</{tag}>"
        return f'<div id="{name}"{label}>{inner_html}</div>'

    def wrapped(self, inner_html: str, tag: str) -> str:
        """Randomly wrap HTML in a layout-only element or return it unchanged."""
        name = self.choice(["page", "content", "with-sidebar"])
        return self.choice(
            [
                inner_html,
                f"<{tag}>{inner_html}</{tag}>",
                f'<div class="{name}">{inner_html}</div>',
            ]
        )

    def some(self, *builders, odds: float = 0.6) -> str:
        return "".join(build() for build in builders if self.random() < odds)

    def repeated(self, template: str, max_words: int) -> str:
        return "".join(
            template.format(self.filler(max_words)) for _ in range(self.randint(2, 4))
        )

    def filler(self, max_words: int = 50) -> str:
        return "text " * self.randint(1 + max_words // 5, max_words)
