"""Synthetic labelled pages for training when no annotated data is available.

Each page is randomly assembled from common site components, so its main text is known. A component
has a semantic tag, a descriptive class or id, both or neither, so that a model learns to use markup
when it is present and text structure when it is not. The text itself is random filler.
"""

from random import Random
from string import ascii_lowercase

from cohortloom.llm.extraction.markup import NAME_GROUPS, TOPIC_WORDS

# The tags used for each component role in semantic HTML.
_SEMANTIC_TAGS = {
    "content": ("article", "article", "article", "main"),
    "header": ("header",),
    "menu": ("nav",),
    "sidebar": ("aside",),
    "related": ("aside", "nav", "section", "footer"),
    "advert": ("aside", "div", "div"),
    "notice": ("dialog", "div", "div"),
    "form": ("form",),
    "comments": ("section", "div"),
    "footer": ("footer",),
}
_NAME_SUFFIXES = (
    "wrapper container inner row col box block item area post content main top".split()
)

# Page-level wrappers are often named after a component that they only contain.
_WRAPPER_NAMES = (
    "content",
    "main",
    "has-sidebar",
    "with-ads",
    "comments-open",
    "nav-closed",
)

_INLINE_TAGS = ("span", "span", "span", "ins", "small", "strong", "a")


def compose_page(seed: int) -> tuple[str, str]:
    """Return a synthetic page's HTML and main text. Both are deterministic for a given `seed`."""
    generator = _PageGenerator(seed)
    return generator.page(), "\n".join(generator.main_blocks)


class _PageGenerator(Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self.main_blocks = []
        self._by_tag = self.choice((0, 0, 0.6, 1, 1))
        self._by_name = self.choice((0, 0.5, 0.9, 1))
        self._by_code = self.choice((0, 0.5, 1))
        self._wordiness = self.choice((8, 20, 40, 40, 70))
        self._vocabulary = [self._code() for _ in range(200)]

    def page(self) -> str:
        if self._chance(0.15):
            return self._article(boxed=self._chance(0.3), titled=self._chance(0.5))
        article = self._article(boxed=self._chance(0.9), titled=self._chance(0.9))
        after = self._some(
            0.25, self._comments, self._comments, self._related, self._advert
        )[:2]
        after += self._some(0.25, self._marked_prose)
        column = self._wrap(
            "".join([*self._some(0.2, self._menu, self._advert), article, *after])
        )
        columns = [column, *self._some(0.3, self._sidebar, self._sidebar)]
        self.shuffle(columns)
        if self._chance(0.07):
            middle = (
                "<table><tr>"
                + "".join(f"<td>{cell}</td>" for cell in columns)
                + "</table>"
            )
        else:
            middle = self._wrap("".join(columns))
        if self._chance(0.3 * self._by_tag) and "<main" not in middle:
            middle = f"<main>{middle}</main>"
        top = self._some(0.65, self._header, self._menu)
        top += self._some(0.3, self._notice, self._advert, self._marked_prose)
        bottom = self._some(
            0.15, self._related, self._form, self._advert, self._comments
        )
        bottom += self._some(0.85, self._footer)
        bottom += self._some(0.15, self._notice, self._marked_prose)
        body = self._wrap("".join([*top, middle, *bottom]))
        return f"<html><body>{f'<form>{body}</form>' if self._chance(0.03) else body}</body></html>"

    def _article(self, boxed: bool, titled: bool) -> str:
        level = self.choice((1, 1, 1, 1, 1, 1, 2))
        title = ""
        if titled:
            class_attr = ' class="title"' if self._chance(0.3 * self._by_name) else ""
            title = (
                f"<h{level}{class_attr}>{self._main(self._phrase(1, 14))}</h{level}>"
            )
            if self._chance(0.15):
                title = self._part("header", title)
        style = self.choices(
            ("<p>{}</p>", "<p>{}", "<div>{}</div>", "{}<br><br>"), (9, 1, 2, 1)
        )[0]
        if style.endswith(("</p>", "</div>")) and self._chance(0.2):
            style = style.replace(
                ">", f' class="{self.choice(("text", self._code()))}">', 1
            )
        inset_prob = self.choice((0, 0.2, 0.5))
        noise_prob = self.choice((0, 0, 0.15, 0.3))
        sections = []
        for _ in range(self.choice((1, 1, 1, 1, 2, 4))):
            blocks = []
            for _ in range(self.choice((1, 1, 2, 3, 5, 8, 16))):
                blocks.append(style.format(self._main(self._prose(self._wordiness))))
                blocks += self._some(inset_prob, self._inset)
                blocks += self._some(inset_prob / 4, self._subsection, self._sources)
                blocks += self._some(noise_prob, self._interruption)
            sections.append("".join(blocks))
        if self._chance(0.4):
            wrapper = self.choice(
                ("<section>{}</section>", self._box("{}"), self._named("content"))
            )
            sections = [wrapper.format(section) for section in sections]
        trailing = self._some(
            0.1, self._related, self._comments, self._footer, self._sidebar
        )
        body = "".join([*sections, *trailing])
        if not boxed:
            return title + body
        if self._chance(0.08):
            return title + self._part("content", body)
        return self._part("content", title + body)

    def _interruption(self) -> str:
        builders = (
            self._advert,
            self._marked_prose,
            self._related,
            self._form,
            self._hidden,
        )
        return self.choices((*builders, self._marked_phrase), (4, 4, 2, 2, 1, 4))[0]()

    def _subsection(self) -> str:
        """Generate a titled subsection whose anchor id may contain a boilerplate keyword."""
        words = [
            self.choice(sorted(TOPIC_WORDS)),
            *self._some(0.5, self._code, self._code),
        ]
        anchor = f' id="{"-".join(self.sample(words, len(words)))}"'
        level = self.choice((2, 2, 3))
        title = f"<h{level}{{}}>{self._main(self._phrase(1, 5))}</h{level}>"
        count = self.choice((1, 1, 2, 4))
        body = "".join(
            f"<p>{self._main(self._prose(self._wordiness))}</p>" for _ in range(count)
        )
        if self._chance(0.3):
            return title.format(anchor) + body
        return f"<section{anchor}>{title.format('')}{body}</section>"

    def _sources(self) -> str:
        """Generate links that count as main text: a single-link paragraph or a plain list."""
        titles = [self._phrase(2, 12) for _ in range(self.choice((1, 1, 2, 3, 5)))]
        self.main_blocks += titles
        links = [f'<a href="/a">{title}</a>' for title in titles]
        if len(links) == 1:
            return f"<p>{links[0]}</p>"
        list_tag = self.choice(("ul", "ol"))
        return (
            f"<{list_tag}>"
            + "".join(f"<li>{link}</li>" for link in links)
            + f"</{list_tag}>"
        )

    def _marked_phrase(self, in_sentence: bool = False) -> str:
        """Generate a hidden or boilerplate-class phrase. No topic-word class if `in_sentence`."""
        role = self.choice(
            ("advert", "advert", "notice", "notice", "related", "form", "comments")
        )
        names = sorted(
            set(NAME_GROUPS[role].split()) - (TOPIC_WORDS if in_sentence else set())
        )
        class_attr = f'class="{self.choice(names)}"'
        tag = self.choice(_INLINE_TAGS)
        attribute = self.choices(
            (class_attr, "hidden", 'style="display:none"'), (6, 1, 1)
        )[0]
        return f"<{tag} {attribute}>{self._prose(self.choice((3, 8, 20)))}</{tag}>"

    def _marked_prose(self) -> str:
        """Generate boilerplate that differs from article text only in its markup."""
        role = self.choice(
            [role for role in _SEMANTIC_TAGS if role not in ("content", "header")]
        )
        paragraphs = "".join(self._blurb() for _ in range(self.choice((1, 1, 2, 4))))
        inner = self.choice((self._prose(20), paragraphs, self._heading() + paragraphs))
        tag = self.choice((*_SEMANTIC_TAGS[role], "div"))
        if tag in ("div", "section"):
            return self._named(
                role, tag if "<" in inner else self.choice((tag, "p"))
            ).format(inner)
        return self._box(inner, tag)

    def _inset(self) -> str:
        def build_blocks(tag: str, count: int, max_words: int) -> str:
            texts = (self._main(self._phrase(1, max_words)) for _ in range(count))
            return "".join(f"<{tag}>{text}</{tag}>" for text in texts)

        kind = self.choice(
            ("h2", "h2", "h3", "ul", "ol", "blockquote", "pre", "table", "figure")
        )
        if kind in ("ul", "ol"):
            inner = build_blocks("li", self.randint(2, 6), self.choice((4, 20)))
        elif kind == "table":
            inner = "".join(
                f"<tr>{build_blocks('td', 3, 4)}</tr>"
                for _ in range(self.randint(1, 4))
            )
        elif kind == "figure":
            inner = '<img src="a.png">' + build_blocks("figcaption", 1, 12)
        elif kind == "blockquote" and self._chance(0.5):
            inner = build_blocks("p", self.randint(1, 2), 40)
        else:
            return build_blocks(kind, 1, 9 if kind.startswith("h") else 40)
        return f"<{kind}>{inner}</{kind}>"

    def _header(self) -> str:
        tag = self.choice(("div", "div", "p", "h1", "h2"))
        site_name = self._link(3) if self._chance(0.7) else self._phrase(1, 4)
        extras = self._some(0.4, self._blurb, self._menu) + self._some(0.15, self._form)
        return self._part("header", "".join([f"<{tag}>{site_name}</{tag}>", *extras]))

    def _menu(self) -> str:
        return self._part("menu", self._links(2))

    def _sidebar(self) -> str:
        builders = (
            self._blurb,
            self._blurb,
            self._links,
            self._links,
            self._advert,
            self._form,
        )
        widgets = (
            self._heading() + self.choice(builders)() for _ in range(self.randint(1, 3))
        )
        wrapper = self.choice(("{}", self._box("{}")))
        return self._part("sidebar", "".join(map(wrapper.format, widgets)))

    def _related(self) -> str:
        if self._chance(0.6):
            return self._part(
                "related", self._heading() + self._links(self.choice((1, 9)))
            )
        wrapper = (
            "<article>{}</article>"
            if self._chance(0.4 * self._by_tag)
            else self._box("{}")
        )
        cards = (
            f"<h3>{self._link(9)}</h3>{self._blurb()}"
            for _ in range(self.randint(1, 4))
        )
        return self._part(
            "related", self._heading() + "".join(map(wrapper.format, cards))
        )

    def _advert(self) -> str:
        inner = self.choice(
            (self._prose(12), self._prose(12), self._blurb(), self._link(12))
        )
        return self._part(
            "advert", "".join([inner, *self._some(0.3, self._link)]), plain=True
        )

    def _notice(self) -> str:
        inner = self.choice((self._prose(20), self._blurb()))
        actions = self._some(0.5, self._button, self._link)
        return self._part("notice", "".join([inner, *actions]), plain=not actions)

    def _hidden(self) -> str:
        hidden_attr = self.choice(("hidden", 'style="display: none"'))
        return (
            f"<div {hidden_attr}>{self.choice((self._prose(20), self._blurb()))}</div>"
        )

    def _form(self) -> str:
        label = f"<label>{self._phrase(1, 8)}</label>" if self._chance(0.6) else ""
        fields = "".join(
            [*self._some(0.4, self._blurb), label, *self._some(0.7, self._button)]
        )
        if self._chance(0.5):
            return f"<form>{fields}</form>"
        return self._part("form", f"{self._heading()}<form>{fields}</form>")

    def _comments(self) -> str:
        wrappers = (self._part("comments", "{}"), self._box("{}"), "<li>{}</li>")
        wrapper = (
            "<article>{}</article>"
            if self._chance(0.2 * self._by_tag)
            else self.choice(wrappers)
        )
        div, paragraph = self._box("{}"), "<p>{}</p>"
        author = self.choice(
            ("<b>{}</b>", '<a href="/u">{}</a>', div, "<h4>{}</h4>", "")
        )
        body = self.choice((paragraph, paragraph, div, div.format(paragraph), " {}"))
        reply = self.choice(("", self._link(1)))
        mean_words = self.choice((10, 25, 60))
        comments = (
            author.format(self._phrase(1, 4))
            + body.format(self._prose(mean_words))
            + reply
            for _ in range(self.choice((1, 2, 3, 5, 9)))
        )
        entries = "".join(map(wrapper.format, comments))
        comment_list = f"<ol>{entries}</ol>" if wrapper.startswith("<li") else entries
        inner = "".join([self._heading(), comment_list, *self._some(0.2, self._form)])
        return self._part("comments", inner, plain=not (author or reply))

    def _footer(self) -> str:
        line = self.choice(("{}", "<p>{}</p>", self._box("{}"))).format(self._prose(12))
        return self._part(
            "footer", "".join([*self._some(0.35, self._links, self._blurb), line])
        )

    def _part(self, role: str, inner: str, plain: bool = False) -> str:
        """Wrap `inner` in markup for `role`.

        `plain` prose usually gets a descriptive class or id, since nothing else identifies it.
        """
        tag = self.choice(_SEMANTIC_TAGS[role]) if self._chance(self._by_tag) else "div"
        is_generic = tag in ("div", "section")
        if (
            self._chance(self._by_name)
            or is_generic
            and self._chance(0.7 * max(plain, self._by_tag))
        ):
            return self._named(role, tag).format(inner)
        return self._box(inner, tag)

    def _named(self, role: str, tag: str = "div") -> str:
        name = self.choice(NAME_GROUPS[role].split())
        if self._chance(0.4):
            name += "-" + self.choice(_NAME_SUFFIXES)
        return f'<{tag} {self.choice(("class", "class", "id"))}="{name}">{{}}</{tag}>'

    def _box(self, inner: str, tag: str = "div") -> str:
        class_attr = f' class="{self._code()}"' if self._chance(self._by_code) else ""
        return f"<{tag}{class_attr}>{inner}</{tag}>"

    def _wrap(self, inner: str) -> str:
        for _ in range(self.choice((0, 0, 0, 1, 1, 2))):
            misleading_tag = (
                f'<div class="{self.choices(_WRAPPER_NAMES, (5, 5, 2, 1, 1, 1))[0]}">'
            )
            use_named_wrapper = self._chance(0.25 * self._by_name)
            inner = (
                f"{misleading_tag}{inner}</div>"
                if use_named_wrapper
                else self._box(inner)
            )
        return inner

    def _main(self, text: str) -> str:
        """Record `text` as main text and return it, sometimes with inline markup or boilerplate."""
        self.main_blocks.append(text)
        words = text.split()
        if len(words) > 4 and self._chance(0.3):
            start = self.randrange(len(words) - 3)
            end = min(start + self.randint(0, len(words) // 3), len(words) - 1)
            topic_span = f'span class="{self.choice(sorted(TOPIC_WORDS))}"'
            element = self.choices(('a href="/a"', "em", topic_span), (5, 4, 1))[0]
            words[start] = f"<{element}>{words[start]}"
            words[end] += f"</{element.split()[0]}>"
        elif self._chance(0.03):
            words.insert(
                self.randint(0, len(words)), self._marked_phrase(in_sentence=True)
            )
        return " ".join(words)

    def _links(self, max_words: int = 5) -> str:
        links = [self._link(max_words) for _ in range(self.randint(1, 7))]
        if self._chance(0.35):
            return self.choice((" ", " | ")).join(links)
        return "<ul>" + "".join(f"<li>{link}</li>" for link in links) + "</ul>"

    def _link(self, max_words: int = 3) -> str:
        return f'<a href="/a">{self._phrase(1, max_words)}</a>'

    def _button(self) -> str:
        return f"<button>{self._phrase(1, 2)}</button>"

    def _heading(self) -> str:
        return f"<h3>{self._phrase(1, 4)}</h3>" if self._chance(0.6) else ""

    def _blurb(self) -> str:
        return f"<p>{self._prose(self.choice((10, 20, 40)))}</p>"

    def _prose(self, mean_words: int) -> str:
        count = 1 + int(mean_words * self.expovariate(1))
        return " ".join(self.choices(self._vocabulary, k=count)) + "." * self._chance(
            0.9
        )

    def _phrase(self, min_words: int, max_words: int) -> str:
        words = [
            self._code(),
            *self.choices(self._vocabulary, k=self.randint(min_words, max_words) - 1),
        ]
        return " ".join(words) + "." * self._chance(0.2)

    def _code(self) -> str:
        return "".join(self.choices(ascii_lowercase, k=self.randint(3, 8)))

    def _some(self, probability: float, *builders) -> list[str]:
        return [builder() for builder in builders if self._chance(probability)]

    def _chance(self, probability: float) -> bool:
        return self.random() < probability
