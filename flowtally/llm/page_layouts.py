"""Generate synthetic pages in varied layouts to train an extractor without real labelled data.

The generator records each page's main text as its label. Page sections have descriptive, random
or no class names, and the elements wrapping the article often have misleading ones. This forces
the model to learn page structure instead of relying on keywords.
"""

from collections.abc import Callable, Iterator
from random import Random
from string import ascii_lowercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from flowtally.llm.tasks import ship_package

# Maps each boilerplate section type to its typical HTML tag and class name keywords.
_PARTS = {
    "menu": (
        "nav",
        "breadcrumb breadcrumbs menu nav navbar navigation pager pagination toolbar",
    ),
    "header": ("header", "banner branding header logo masthead topbar"),
    "advert": (
        "aside",
        "ad ads adsense advert advertisement advertising anzeige promo pub publicidad sponsor"
        " sponsored werbung",
    ),
    "notice": (
        "dialog",
        "alert consent cookie cookies dialog disclaimer gdpr modal notice popup",
    ),
    "sidebar": (
        "aside",
        "aside complementary recommended related share side sidebar social widget",
    ),
    "form": ("form", "form login newsletter paywall search signup subscribe"),
    "comments": (
        "section",
        "comentarios comment commentaires comments discussion disqus kommentare replies respond",
    ),
    "footer": ("footer", "colophon contentinfo copyright foot footer legal tags"),
}
_CONTENT_NAMES = "article body content entry main post prose story text".split()
_STYLE_NAMES = (
    "caption code highlight image intro lead paragraph quote summary table text".split()
)
_LAYOUT_NAMES = (
    "category col container has inner layout no open page row site with wrap".split()
)
_PASSAGES = [*["p"] * 12, *"h2 h2 h3 blockquote figure pre ul ol table".split()]


def _wrap(opening_tag: str, inner_html: str) -> str:
    return f"<{opening_tag}>{inner_html}</{opening_tag.split()[0]}>"


class _TextGenerator:
    """Generate random text and class names, recording the main text lines in `kept`."""

    def __init__(self, seed: int):
        self.random, self.kept = Random(seed), []

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def pick(self, choices: str | list[str]) -> str:
        return self.random.choice(
            choices.split() if isinstance(choices, str) else choices
        )

    def some(self, generate: Callable[[], str], min_count: int, max_count: int) -> str:
        return "".join(
            generate() for _ in range(self.random.randint(min_count, max_count))
        )

    def word(self) -> str:
        return "".join(
            self.random.choices(ascii_lowercase, k=self.random.randint(2, 8))
        )

    def text(self, max_words: int, keep: bool = False) -> str:
        count = max(1, round(max_words ** self.random.random() ** 0.4))
        text = " ".join(self.word() for _ in range(count))
        text += "." if max_words > 10 and self.chance(0.7) else ""
        self.kept += [text] * keep
        return text

    def named(self, tag: str, *words: str) -> str:
        """Build an opening tag with a class based on `words`, or a random class if omitted."""
        suffix = [self.word()] if not words or self.chance(0.4) else []
        return f'{tag} class="{"-".join([*words, *suffix])}"'


class _BoilerplateGenerator(_TextGenerator):
    def links(self) -> str:
        if self.chance(0.3):
            separator = self.pick([" ", " | ", " &raquo; "])
            return self.some(
                lambda: _wrap('a href="/"', self.text(4)) + separator, 1, 6
            )
        return _wrap(
            "ul",
            self.some(lambda: _wrap("li", _wrap('a href="/"', self.text(8))), 1, 6),
        )

    def line(self, max_words: int) -> str:
        return self.text(max_words) + f' <a href="/">{self.text(5)}</a>' * self.chance(
            0.25
        )

    def blurb(self, max_words: int) -> str:
        if self.chance(0.3):
            return self.line(max_words)
        heading = _wrap(self.pick("h2 h3 h4"), self.text(5)) if self.chance(0.3) else ""
        return heading + self.some(
            lambda: _wrap(self.pick("p p div"), self.line(max_words)), 1, 2
        )

    def comments(self) -> str:
        tag = self.pick("div div article li p")
        item_tag = self.pick([tag, self.named(tag), self.named(tag, "comment")])
        has_author = tag != "p" and self.chance(0.6)

        def generate_comment() -> str:
            author = _wrap("div", self.text(4)) if has_author else ""
            return _wrap(
                item_tag,
                self.line(80) if tag == "p" else author + _wrap("p", self.line(80)),
            )

        heading = _wrap(self.pick("h2 h3"), self.text(3)) if self.chance(0.6) else ""
        comments_html = self.some(generate_comment, 1, 7)
        return heading + (_wrap("ol", comments_html) if tag == "li" else comments_html)

    def _content_of(self, part: str) -> str:
        if part == "comments":
            return self.comments()
        if part == "menu" or self.chance(0.2):
            return self.links()
        if part == "header":
            return _wrap(self.pick("h1 div"), self.text(4)) + self.some(
                self.links, 0, 1
            )
        if part == "footer" and self.chance(0.5):
            return f"&copy; {self.text(20)}"
        return self.blurb(60) + (
            self.links() if part == "sidebar" and self.chance(0.5) else ""
        )

    def part(self, part: str, may_be_bare: bool) -> str:
        tag, class_names = _PARTS[part]
        if part in ("advert", "notice") and self.chance(0.15):
            return _wrap(self.named("p", self.pick(class_names)), self.text(40))
        container = self.pick("div div div section")
        opening_tags = [self.named(container, self.pick(class_names))] * 3 + [
            self.named(container)
        ] * 2
        opening_tags += [tag] * (tag != "section") + ["div"] * may_be_bare
        return _wrap(self.pick(opening_tags), self._content_of(part))

    def any_of(self, parts: str, max_count: int, may_be_bare: bool = False) -> str:
        return self.some(lambda: self.part(self.pick(parts), may_be_bare), 0, max_count)


class _PageGenerator(_BoilerplateGenerator):
    def prose(self, max_words: int) -> str:
        """Generate a line of main text, occasionally with a link or a copyright sign."""
        text = self.text(max_words, keep=True)
        if self.chance(0.8):
            return text
        link_text = self.text(5) if self.chance(0.85) else "©"
        self.kept[-1] += f" {link_text}"
        return f'{text} <a href="/">{link_text}</a>'

    def passage(self) -> str:
        tag = self.pick(_PASSAGES)
        if tag in ("ul", "ol"):
            inner_html = self.some(lambda: _wrap("li", self.prose(15)), 1, 4)
        elif tag == "figure":
            inner_html = _wrap("figcaption", self.prose(20))
        elif tag == "table":
            inner_html = _wrap(
                "tr", self.some(lambda: _wrap(self.pick("td th"), self.prose(8)), 1, 4)
            )
        elif self.chance(0.03):
            inner_html = _wrap('a href="/"', self.text(10, keep=True))
        else:
            inner_html = self.prose(8 if tag[0] == "h" else 150)
        style_names = [self.pick(_STYLE_NAMES)] if self.chance(0.6) else []
        if tag in ("pre", "table", "figure", "blockquote") and self.chance(0.4):
            return _wrap(self.named("div", *style_names), _wrap(tag, inner_html))
        return _wrap(
            self.named(tag, *style_names) if self.chance(0.1) else tag, inner_html
        )

    def passages(self, max_extra: int, container: str | None = None) -> str:
        """Generate passages with occasional boilerplate, wrapping each in `container` if given."""

        def generate_passage() -> str:
            boilerplate = self.any_of(
                "advert advert sidebar form notice menu", int(self.chance(0.15))
            )
            return boilerplate + (
                _wrap(container, self.passage()) if container else self.passage()
            )

        intro = _wrap("p", self.prose(150))
        return (_wrap(container, intro) if container else intro) + self.some(
            generate_passage, 0, max_extra
        )

    def body_text(self) -> str:
        style = self.random.random()
        max_extra = self.random.choice([1, 6, 12])
        if style < 0.15:
            section_tag = self.pick(
                ["section", self.named("section"), self.named("div")]
            )
            intro = self.passages(1) if self.chance(0.5) else ""
            return intro + self.some(lambda: _wrap(section_tag, self.passages(4)), 2, 4)
        if style < 0.22:
            return self.passages(max_extra, self.pick(["div", self.named("div")]))
        if style < 0.26:
            return self.some(lambda: _wrap("div", self.prose(150)), 2, 6)
        passages = self.passages(max_extra)
        return _wrap(self.wrapper("div"), passages) if style < 0.5 else passages

    def wrapper(self, tag: str) -> str:
        """Build an article wrapper's opening tag, usually with a generic or misleading class."""
        misleading_name = self.pick(_PARTS[self.pick(list(_PARTS))][1])
        class_options = [
            [self.pick(_CONTENT_NAMES)],
            [self.pick(_LAYOUT_NAMES), misleading_name],
            [],
        ]
        return (
            tag
            if self.chance(0.3)
            else self.named(tag, *self.random.choice(class_options))
        )

    def heading(self) -> str:
        if self.chance(0.1):
            return ""
        title = _wrap("h1" if self.chance(0.88) else "h2", self.text(12, keep=True))
        if self.chance(0.15):
            byline_tag = self.named(
                self.pick("div p"), self.pick("author byline date meta")
            )
            title += _wrap(byline_tag, self.text(8))
        if self.chance(0.15):
            title += _wrap("p", self.prose(50))
        container = self.pick(["header", self.named("header"), self.named("div")])
        return _wrap(container, title) if self.chance(0.25) else title

    def article(self) -> str:
        tag = self.pick("article article article main div div div section td")
        inner_html = self.heading() + self.body_text()
        inner_html += self.any_of(
            "comments comments footer sidebar", int(self.chance(0.5))
        )
        article = _wrap(self.wrapper(tag), inner_html)
        if tag == "td":
            return _wrap("table", _wrap("tr", _wrap("td", self.links()) + article))
        if tag in ("article", "main") and self.chance(0.2):
            before, after = (
                _wrap("p", self.line(40)) * self.chance(0.7) for _ in range(2)
            )
            return before + article + after
        return article

    def html(self) -> str:
        page = self.article()
        for _ in range(self.random.randint(0, 2)):
            column = (
                self.any_of("menu advert", 1)
                + page
                + self.any_of("comments sidebar form", 2)
            )
            page = _wrap(self.wrapper(self.pick("main div div div section")), column)
        before = self.any_of(
            "header menu menu notice advert sidebar", 3, may_be_bare=True
        )
        after = self.any_of(
            "sidebar comments form advert footer footer notice", 3, True
        )
        page = before + page + after
        if self.chance(0.3):
            page = _wrap(self.wrapper(self.pick("div div form")), page)
        return _wrap("html", _wrap(self.wrapper("body"), page))


def labelled_page(seed: int) -> tuple[str, str]:
    """Generate a random page and return its HTML and main text."""
    generator = _PageGenerator(seed)
    return generator.html(), "\n".join(generator.kept)


def generate_labelled_pages(spark: SparkSession, count: int) -> DataFrame:
    """Generate `count` deterministic rows of `html` and `main_text`."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for seeds in batches:
            htmls, texts = zip(*map(labelled_page, seeds["id"].to_pylist()))
            yield pa.record_batch({"html": htmls, "main_text": texts})

    ship_package(spark)
    return spark.range(count).mapInArrow(
        generate_batches, "html STRING, main_text STRING"
    )
