"""Generate synthetic training pages with known main text by placing filler text in random, common article layouts.

As on real pages, the same tokens appear in both boilerplate and article markup: anchors derived from their
heading, spacing and colour classes, syntax-highlighted code. A node therefore cannot be classified by name alone.
"""

import random
import string
from collections.abc import Iterator
from functools import partial

import pyarrow as pa

from ratewise.llm.kernels.names import TOKEN_TO_CUE, CUE_TOKENS

# The tag used for each page part when the page has semantic markup.
SEMANTIC_TAGS_BY_PART = {
    "content": "article",
    "navigation": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "comments": "section",
    "action": "form",
}

# The most common names for these parts, used half of the time.
DEFAULT_NAMES = {
    "advert": "ad",
    "comments": "comments",
    "notice": "cookie notice",
    "sidebar": "related sidebar",
}

# Real-world class names of page wrappers, some of which resemble boilerplate names.
WRAPPER_NAMES = (
    "container page wrap row main site-content has-sidebar content-sidebar-wrap"
)

# Tokens combined with a cue. Qualifiers and suffixes preserve its meaning, style words make it presentational,
# and referring words only mention it.
QUALIFIERS = "all article bottom entry inline js latest main most page post reader site top user your"
SUFFIXES = (
    "area articles bar block box buttons container content inner links list news posts section slot stories text "
    "this thread wrapper"
)
STYLE_WORDS = "align bg border btn color float font icon margin overflow pad padding pull rounded sticky theme"
REFERRING_WORDS = "after before category has no tag topic with without"

# Cues that are also common words, so on their own they may name a section topic or an inline phrase.
TOPICS = (
    "advertising alert consent cookies copyright dialog discussion feedback form legal login logo menu navigation "
    "notification popular promotion recommended related reply responses search sharing social tags"
)

# Cues whose boilerplate is mostly links and form fields, so an unknown compound containing one may well name prose.
WEAK_CUES = "discussion feedback form legal logo menu navigation popular search share sharing social tags"
INLINE_BOILERPLATE = "ad ads adsbygoogle advert advertisement banner hidden popup promo share sponsored subscribe"
ALL_CUES = " ".join(TOKEN_TO_CUE)


class NameGenerator:
    """Generate random element names, with per-page probabilities for descriptive and presentational ones."""

    def __init__(self, seed: int):
        self.dice = random.Random(seed)
        self.telling, self.styled = self.dice.choice((0, 0.5, 1, 1)), self.dice.choice(
            (0, 0.1, 0.2, 0.6)
        )

    def chance(self, probability: float) -> bool:
        return self.dice.random() < probability

    def one_of(self, words: str) -> str:
        return self.dice.choice(words.split())

    def new_word(self) -> str:
        return "".join(self.dice.choices(string.ascii_lowercase, k=6))

    def usual_or_new(self, words: str) -> str:
        return self.one_of(words) if self.chance(0.65) else self.new_word()

    def style_class(self) -> str:
        factory_weights = {
            self.new_word: 3,
            lambda: f"{self.new_word()}-{self.usual_or_new(SUFFIXES)}": 2,
            lambda: f"{self.one_of(CUE_TOKENS['content'])}-{self.usual_or_new(SUFFIXES)}": 1,
            lambda: self.one_of(CUE_TOKENS["placement"]): 1,
            lambda: f"{self.usual_or_new(STYLE_WORDS)}-{self.one_of(CUE_TOKENS['placement'])}": 3,
            lambda: f"{self.one_of(CUE_TOKENS['placement'])}-{self.new_word()}": 1,
            lambda: f"{self.one_of(STYLE_WORDS)}-{self.one_of(TOPICS + ' header footer hidden hidden')}": 1,
            lambda: "-".join(
                self.dice.sample((self.one_of(WEAK_CUES), self.new_word()), 2)
            ): 1,
            lambda: f"{self.one_of(REFERRING_WORDS)}-{self.one_of(ALL_CUES)}": 1,
        }
        return self.pick(factory_weights)

    def pick(self, factory_weights: dict) -> str:
        return self.dice.choices(list(factory_weights), list(factory_weights.values()))[
            0
        ]()

    def decoration(self) -> str:
        """Return attributes that do not reveal the element's purpose, or an empty string."""
        if not self.chance(self.styled):
            return ""
        if self.chance(0.15):
            return (
                f' id="{self.new_word()}-{self.usual_or_new(CUE_TOKENS["placement"])}"'
            )
        return f' class="{self.style_class()} {self.style_class() * self.chance(0.3)}"'

    def words_for(self, part: str) -> str:
        return (
            DEFAULT_NAMES[part]
            if part in DEFAULT_NAMES and self.chance(0.5)
            else CUE_TOKENS[part]
        )

    def compound(self, cue: str, usual: bool) -> str:
        """Join a cue with a meaning-preserving affix or another cue. ``usual`` restricts affixes to known ones."""
        choose_affix = (
            self.one_of if usual or cue in WEAK_CUES.split() else self.usual_or_new
        )
        second_cue = self.one_of(
            f"{CUE_TOKENS['notice']} {CUE_TOKENS['action']} banner widget"
        )
        options = (
            f"{choose_affix(QUALIFIERS)}-{cue}",
            f"{cue}-{choose_affix(SUFFIXES)}",
            f"{cue}-{second_cue}",
        )
        return (
            f"{choose_affix(QUALIFIERS)}-" * self.chance(0.15)
            + self.dice.choices(options, (2, 3, 1))[0]
        )

    def telling_name(self, words: str, by_id: bool = True) -> str:
        """Return descriptive attributes that name an element with one of ``words``."""
        name = self.one_of(words)
        extra_class = self.new_word() * self.chance(0.3)
        if self.chance(0.5):
            is_content = words == CUE_TOKENS["content"]
            name = (
                f"{name}-{self.usual_or_new(f'{words} {SUFFIXES}')}"
                if is_content
                else self.compound(name, False)
            )
        if by_id and name not in TOPICS.split() and self.chance(0.3):
            return f' {self.one_of("id id id role")}="{name}" class="{extra_class}"'
        spacing_class = (
            f"{self.one_of(STYLE_WORDS)}-{self.one_of('top bottom')}"
            * self.chance(0.05)
        )
        return (
            f' class="{name} {extra_class} {spacing_class}"'
            + f' id="{self.new_word()}"' * self.chance(0.1)
        )

    def subject(self) -> list[str]:
        """Return heading words. Multi-word headings may contain any cue; single-word headings only a common word."""
        if self.chance(0.45):
            return [
                (
                    self.one_of(TOPICS)
                    if self.chance(0.8)
                    else self.usual_or_new(CUE_TOKENS["placement"])
                )
            ]
        words = [
            self.usual_or_new(self.dice.choice((TOPICS, ALL_CUES))),
            *(self.new_word() for _ in range(3)),
        ]
        return self.dice.sample(words[: (n := self.dice.choice((2, 2, 3, 4)))], n)


class BoilerplateGenerator(NameGenerator):
    """Generate the non-article parts of a page. A ``marked`` part is identifiable by its tag or name."""

    def __init__(self, seed: int):
        super().__init__(seed)
        self.semantic = self.dice.choice((0, 0, 0.6, 1, 1))

    def filler(self, max_words: int) -> str:
        return self.new_word() + " filler" * (
            round(max_words ** self.dice.triangular(0, 1, 0.8)) - 1
        )

    def several(self, factory, max_count: int) -> str:
        return "".join(factory() for _ in range(round(max_count ** self.dice.random())))

    def some_of(self, probability: float, *factories) -> str:
        return "".join(
            factory()
            for factory in self.dice.sample(factories, len(factories))
            if self.chance(probability)
        )

    def enclosed(self, tag: str, inner: str) -> str:
        return f"<{tag}{self.decoration()}>{inner}</{tag}>"

    def box(self, part: str, inner: str, marked: bool = False) -> str:
        default_tag = "section" if self.chance(self.semantic / 5) else "div"
        is_semantic = self.chance(self.semantic * (1 if part == "content" else 0.8))
        tag = (
            SEMANTIC_TAGS_BY_PART.get(part, default_tag) if is_semantic else default_tag
        )
        if not (self.chance(self.telling) or marked and tag in ("div", "section")):
            return self.enclosed(tag, inner)
        use_placement = part != "content" and not marked and self.chance(0.15)
        return f"<{tag}{self.telling_name(self.words_for('placement' if use_placement else part))}>{inner}</{tag}>"

    def wrapped(self, inner: str, probability: float) -> str:
        while self.chance(probability):
            attributes = (
                f' class="{self.one_of(WRAPPER_NAMES)}"'
                if self.chance(self.telling / 2)
                else self.decoration()
            )
            tag = "div" if self.chance(0.9) else "page-view"
            inner = f"<hr><{tag}{attributes}>{inner}</{tag}><hr>"
        return inner

    def link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self.filler(max_words)}</a>'

    def links(self, max_words: int = 2) -> str:
        if self.chance(0.6):
            return f"<ul>{''.join(f'<li>{self.link(max_words)}</li>' for _ in range(self.dice.randint(2, 8)))}</ul>"
        return self.dice.choice((" ", " | ")).join(
            self.link(max_words) for _ in range(self.dice.randint(2, 8))
        )

    def blurb(self, max_words: int = 50) -> str:
        return self.dice.choice(
            ("{}", "<p>{}</p>", "<p>{}</p>", "<div>{}</div>")
        ).format(self.filler(max_words))

    def caption(self) -> str:
        return f"<h3>{self.filler(3)}</h3>" * self.chance(0.6)

    def titled_box(self, part: str, inner: str, marked: bool) -> str:
        """Return a boilerplate container whose id or class may match its heading, as in article sections."""
        if self.chance(0.5 if marked else 0.75):
            return self.box(part, self.caption() + inner, marked)
        name, tag, attribute = map(
            self.one_of, (self.words_for(part), "div section", "id id class")
        )
        if self.chance(0.65) or marked and attribute == "id" and name in TOPICS.split():
            name = self.compound(name, usual=True)
        return f'<{tag} {attribute}="{name}"><h2>{name} {self.dice.randrange(99)}</h2>{inner}</{tag}>'

    def menu(self) -> str:
        return (
            self.box("navigation", self.links())
            if self.chance(0.7)
            else self.enclosed("div", self.links())
        )

    def masthead(self) -> str:
        logo_template = self.dice.choice(
            ("<div>{}</div>", "<h2>{}</h2>", "{}", "<h1>{}</h1>")
        )
        site_name = self.link() if self.chance(0.6) else self.filler(3)
        extras = self.some_of(0.5, self.menu, lambda: self.blurb(12))
        return self.box(
            "header",
            logo_template.format(site_name) + extras,
            marked="h1" in logo_template,
        )

    def notice(self, marked: bool = False) -> str:
        if self.chance(0.1):
            return f"<p{self.telling_name(CUE_TOKENS['notice'])}>{self.filler(40)}</p>"
        inner = self.blurb() + self.some_of(
            0.4, self.link, lambda: "<button>ok</button>"
        )
        return self.dice.choice((self.box, self.titled_box))("notice", inner, marked)

    def advert(self, marked: bool = False) -> str:
        if self.chance(0.15):
            slot_id = "-".join(
                self.dice.sample(
                    (self.one_of("ad ads advert"), self.new_word(), self.new_word()), 3
                )
            )
            tag = self.one_of("div section")
            attributes = self.dice.choice(
                (f' id="{slot_id}"', self.telling_name("banner"))
            )
            return f"<{tag}{attributes}>{self.caption()}{self.blurb(40)}</{tag}>"
        if self.chance(0.2):
            tag = self.one_of("div div p p figure h4 ins a")
            return f"<hr><{tag}{self.telling_name(INLINE_BOILERPLATE, by_id=False)}>{self.filler(40)}</{tag}><hr>"
        variants = (
            self.blurb(40),
            self.caption() + self.blurb(20) + self.link(),
            self.link(12),
        )
        return self.box("advert", self.dice.choice(variants), marked)

    def form(self) -> str:
        fields = self.some_of(
            0.5, self.caption, self.blurb, lambda: f"<label>{self.filler(4)}</label>"
        )
        return f"<form>{fields}<input><button>{self.filler(2)}</button></form>"

    def invitation(self, marked: bool = False) -> str:
        if self.chance(0.2):
            return f'<div class="{self.one_of(WEAK_CUES)}-{self.new_word()}">{self.links()}</div>'
        return self.titled_box(
            "action", self.dice.choice((self.links(), self.blurb(20))), marked
        )

    def sidebar(self, marked: bool = False) -> str:
        widget_template = self.dice.choice(("{}", "<div>{}</div>"))
        prose = self.several(lambda: self.blurb(80), 3) * self.chance(0.5)
        links = self.several(
            lambda: widget_template.format(self.caption() + self.links(8)), 3
        ) * (not prose or self.chance(0.6))
        return self.titled_box(
            "sidebar", prose + links, bool(prose) and (marked or not links)
        )

    def comments(self, marked: bool = False) -> str:
        tag = self.dice.choice(("div", "div", "li", "article"))
        has_author = self.chance(0.7)
        attributes = ' class="comment"' * self.chance(self.telling)

        def make_comment() -> str:
            author = self.dice.choice(
                (
                    self.link(2),
                    f"<b>{self.filler(3)}</b>",
                    f"<div>{self.filler(3)}</div>",
                )
            )
            body = self.several(lambda: f"<p>{self.filler(120)}</p>", 2)
            return f"<{tag}{attributes}>{author}{body}</{tag}>" if has_author else body

        thread = (
            make_comment() * has_author
            + self.several(make_comment, 12)
            + self.some_of(0.3, self.form)
        )
        if has_author and self.chance(0.3):
            topic = self.one_of("discussion feedback responses")
            return f'<section id="{topic}"><h2>{topic} 2</h2>{thread}</section>'
        return self.titled_box("comments", thread, marked or not has_author)

    def footer(self, marked: bool = False) -> str:
        return self.box(
            "footer", self.blurb(40) + self.some_of(0.4, self.links, self.blurb), marked
        )

    def hidden(self) -> str:
        tag = self.one_of("div p")
        attributes = self.dice.choice(
            (" hidden", ' style="display:none"', ' class="hidden"')
        )
        return f"<{tag}{attributes}>{self.filler(100)}</{tag}>"

    def interjection(self) -> str:
        """Return inline boilerplate to insert into a line of main text."""
        name = self.one_of(INLINE_BOILERPLATE)
        attributes = self.dice.choice(
            (
                f' class="{name}"',
                f' class="{self.compound(name, usual=True)}"',
                " hidden",
            )
        )
        return (
            f"<span{attributes}>{self.filler(8)}</span>"
            if self.chance(0.8)
            else "<button>copy</button>"
        )


class SyntheticPage(BoilerplateGenerator):
    """Generate one page and record its ground-truth article text in ``lines``."""

    def __init__(self, seed: int):
        super().__init__(seed)
        self.paragraph_tag = self.one_of("p p p p p div br")
        self.lines: list[str] = []

    def phrase(self, text: str) -> str:
        """Wrap ``text`` in an inline element whose class or id may be a cue that is also a common word."""
        tag = self.one_of("span span a em")
        common_word = self.one_of(
            f"{TOPICS} {CUE_TOKENS['placement']} comment header notice sponsor"
        )
        name = self.dice.choice(
            (
                common_word,
                f"{common_word}-text",
                f"{self.one_of(ALL_CUES)}-{self.new_word()}",
            )
        )
        attributes = (
            f' {self.one_of("class class id")}="{name}"'
            if self.chance(0.4)
            else self.decoration()
        )
        return f"<{tag}{attributes}>{text}</{tag}>"

    def line(self, tag: str, max_words: int, attributes: str | None = None) -> str:
        """Generate and record one block of main text, which may contain inline markup or be a link."""
        text_parts = [self.filler(max_words)]
        is_link = tag != "div" and len(text_parts[0]) < 80 and self.chance(0.04)
        html_parts = [f"<a>{text_parts[0]}</a>" if is_link else text_parts[0]]
        while self.chance(0.25 if max_words > 30 else 0.05):
            index = self.dice.randint(0, len(text_parts))
            text_parts.insert(index, self.filler(8))
            html_parts.insert(index, self.phrase(text_parts[index]))
        self.lines.append(" ".join(text_parts))
        html_parts.insert(
            self.dice.randint(1, len(html_parts)), self.some_of(0.05, self.interjection)
        )
        inner = (self.phrase if self.chance(0.02) else str)(" ".join(html_parts))
        return (
            f"{inner}<br>"
            if tag == "br"
            else f"<{tag}{attributes or self.decoration()}>{inner}</{tag}>"
        )

    def paragraph(self) -> str:
        return self.line(self.paragraph_tag if self.chance(0.9) else "div", 300)

    def heading(self, words: list[str], has_anchor: bool) -> str:
        self.lines.append(" ".join(words))
        attributes = self.dice.choice(
            (self.decoration(), self.telling_name("header") * self.chance(0.2))
        )
        template = "<h2{}>{}</h2>" if self.chance(0.9) else "<h2><span{}>{}</span></h2>"
        return template.format(
            f' id="{"-".join(words)}"' if has_anchor else attributes, self.lines[-1]
        )

    def section(self) -> str:
        """Return a heading and its body. The anchor is the heading's slug or, occasionally, just a topic name."""
        words = self.subject()
        tag = self.one_of("section section div")
        has_anchor = self.chance(0.7)
        anchor = (
            f"{self.one_of(TOPICS)}-{self.new_word()}"
            if self.chance(0.1)
            else "-".join(words)
        )
        heading = self.heading(words, not has_anchor and self.chance(0.5))
        inner = (
            f"<header>{heading}</header>" if self.chance(0.05) else heading
        ) + self.line("p", 200)
        inner += self.several(self.passage, 4) if self.chance(0.6) else ""
        attribute = (
            "class"
            if len(words) > 1 and anchor == "-".join(words) and self.chance(0.25)
            else "id"
        )
        return (
            f'<{tag} {attribute}="{anchor}">{inner}</{tag}>'
            if has_anchor
            else self.enclosed(tag, inner)
        )

    def quotation(self) -> str:
        return self.enclosed(
            "blockquote",
            self.line("p", 60) + self.some_of(0.3, lambda: self.line("footer", 5)),
        )

    def listing(self) -> str:
        def make_link_item() -> str:
            self.lines.append(self.filler(12))
            return f"<li><a>{self.lines[-1]}</a></li>"

        def make_nested_item() -> str:
            return f"<li>{self.line('p', 20)}{self.enclosed('ul', self.several(lambda: self.line('li', 9), 3))}</li>"

        make_item = self.dice.choices(
            (lambda: self.line("li", 40), make_link_item, make_nested_item), (8, 1, 1)
        )[0]
        return self.enclosed("ul", make_item() + self.several(make_item, 6))

    def table(self) -> str:
        """Return a table whose rows may be named by position, and whose cells by position or column topic."""

        def make_attributes(words: str) -> str:
            return self.telling_name(words) * self.chance(0.3)

        def make_row(group_tag: str, words: str) -> str:
            cells = self.line(
                "td", 3, make_attributes(f"{words} {TOPICS} comment comments sponsor")
            ) + self.line("td", 6)
            return f"<{group_tag}{make_attributes(words)}><tr{make_attributes(words)}>{cells}</tr></{group_tag}>"

        rows = self.some_of(
            0.6, lambda: make_row("thead", "header head")
        ) + self.several(lambda: make_row("tbody", "row"), 3)
        return self.wrapped(
            self.enclosed(
                "table",
                rows + self.some_of(0.3, lambda: make_row("tfoot", "footer foot")),
            ),
            0.2,
        )

    def code(self) -> str:
        tokens = [self.filler(6) for _ in range(self.dice.randint(1, 5))]
        self.lines.append(" ".join(tokens))
        attributes = (
            self.telling_name(self.dice.choice(("comment", ALL_CUES))) for _ in tokens
        )
        spans = map("<span{}>{}</span>".format, attributes, tokens)
        return f"<pre><code>{' '.join(map(self.dice.choice, zip(spans, tokens)))}</code></pre>"

    def passage(self) -> str:
        """Return one element of the article body: either content or embedded boilerplate."""
        factory_weights = {
            self.paragraph: 26,
            lambda: self.heading(self.subject(), self.chance(0.6))
            + self.paragraph(): 4,
            self.section: 4,
            self.listing: 2,
            self.table: 1.5,
            self.code: 2,
            self.quotation: 1,
            lambda: self.enclosed("figure", "<img>" + self.line("figcaption", 20)): 1,
            lambda: self.enclosed(
                "div", self.several(lambda: self.line("p", 100), 3)
            ): 2,
            lambda: self.advert(marked=True): 3,
            lambda: self.dice.choice((self.sidebar, self.notice, self.invitation))(
                marked=True
            ): 3,
            lambda: self.dice.choice((self.form, self.hidden, self.menu))(): 1.5,
        }
        return self.pick(factory_weights)

    def article(self) -> str:
        title = (
            self.line("h1" if self.chance(0.8) else "h2", 14)
            if self.chance(0.9)
            else ""
        )
        in_header = title and self.chance(0.2)
        if in_header:
            title = self.box(
                "header", title + self.some_of(0.3, lambda: self.line("p", 25))
            )
        body = self.pick({self.paragraph: 9, self.section: 1})
        body += self.some_of(
            0.9, lambda: self.several(self.passage, 20)
        ) + self.some_of(0.25, self.section)
        if self.chance(0.35):
            attributes = (
                self.telling_name(CUE_TOKENS["content"])
                if self.chance(self.telling)
                else self.decoration()
            )
            body = f"<div{attributes}>{body}</div>"
        if not in_header and self.chance(0.1):
            return title + (self.box("content", body) if self.chance(0.5) else body)
        trailer_factories = self.comments, self.footer, self.invitation, self.sidebar
        html = (
            title
            + body
            + self.some_of(
                0.2, *(partial(factory, marked=True) for factory in trailer_factories)
            )
        )
        if self.chance(self.semantic / 8):
            return f'<article class="post {self.one_of(REFERRING_WORDS)}-{self.one_of(ALL_CUES)}">{html}</article>'
        return self.box("content", html)

    def page(self) -> str:
        above = self.some_of(0.15, self.menu, self.advert)
        below = self.some_of(0.3, self.comments, self.sidebar)
        main_column = above + self.article() + below
        main_column = (
            f"<main>{main_column}</main>"
            if self.chance(self.semantic / 2)
            else self.wrapped(main_column, 0.35)
        )
        columns = [
            self.some_of(0.25, self.sidebar),
            main_column,
            self.some_of(0.3, self.sidebar, self.advert),
        ]
        table_layout = f"<table><tr><td>{'<td>'.join(columns)}</table>"
        middle = (
            table_layout if self.chance(0.08) else self.wrapped("".join(columns), 0.35)
        )
        top = self.some_of(0.5, self.masthead, self.menu, self.advert, self.notice)
        bottom = self.some_of(0.2, self.form, self.notice, self.hidden) + self.some_of(
            0.9, self.footer
        )
        html = self.wrapped(top + middle + bottom, 0.25)
        return f"<form>{html}</form>" if self.chance(0.02) else html


def compose_pages(seeds: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Generate one ``(html, text)`` row per input row, using its ``id`` as the random seed."""
    for batch in seeds:
        layouts = [SyntheticPage(seed) for seed in batch["id"].to_pylist()]
        pages = [layout.page() for layout in layouts]
        yield pa.record_batch(
            {"html": pages, "text": ["\n".join(layout.lines) for layout in layouts]}
        )
