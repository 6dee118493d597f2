"""Generate labelled synthetic training pages by placing corpus paragraphs in random layouts.

Weak labels only cover well-marked-up pages, which hardly need a model. Synthetic pages cover the rest: each section has
a semantic tag, a descriptive class name or neither, so the classifier learns to use context when markup gives no signal.
"""

import string
from collections.abc import Callable, Sequence
from html import escape
from random import Random

import numpy as np

from sparklane.llm.extraction.blocks import Page, parse_html
from sparklane.llm.extraction.features import BOILERPLATE_NAMES, CONTENT_NAMES

# Typical phrases for each kind of boilerplate section.
PHRASES = {
    "menu": (
        "Home",
        "About us",
        "News",
        "Contact",
        "Log in",
        "Privacy",
        "Terms",
        "Next",
        "Skip to content",
    ),
    "notice": (
        "We use cookies to improve your experience.",
        "By continuing you accept our privacy policy.",
    ),
    "advert": ("Advertisement", "Sponsored", "Buy now and save!"),
    "sidebar": (
        "Related articles",
        "Most read",
        "Popular posts",
        "You may also like",
        "Read more",
    ),
    "form": ("Subscribe to our newsletter", "Your email address", "Sign up", "Search"),
    "sharing": ("Share this", "Print", "Email", "Tags"),
    "comments": ("Comments", "Leave a reply", "Reply", "said:", "wrote:", "2 days ago"),
    "footer": ("© All rights reserved.", "Copyright", "©", "Powered by"),
}

_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "advert": "aside",
    "form": "form",
}
_LINK_TEMPLATE = '<a href="/">{}</a>'
_MAIN_TEXT_MARKER = "\N{OBJECT REPLACEMENT CHARACTER}"


def generate_labelled_page(
    paragraphs: Sequence[str], rng: Random
) -> tuple[Page, np.ndarray]:
    """Return a page built from sampled paragraphs and its block labels: 1 for main text, 0 otherwise."""
    page = parse_html(_LayoutGenerator(paragraphs or PHRASES["notice"], rng).html())
    labels = np.array(
        [block.text.startswith(_MAIN_TEXT_MARKER) for block in page.blocks], np.float32
    )
    return (
        page._replace(
            blocks=[
                block._replace(text=block.text.lstrip(_MAIN_TEXT_MARKER))
                for block in page.blocks
            ]
        ),
        labels,
    )


class _LayoutGenerator:
    def __init__(self, paragraphs: Sequence[str], rng: Random):
        self._paragraphs, self._random = paragraphs, rng
        self._tagged, self._named = rng.choice(
            [(0.9, 1), (0.5, 0.9), (0, 1), (0.5, 0.5), (0, 0), (0, 0)]
        )
        self._noisy = rng.choice([0, 0.5, 1])

    def html(self) -> str:
        before = self._some((0.15, self._menu), (0.25, self._advert))
        after = self._some(
            (0.3, self._sharing),
            (0.25, self._advert),
            (0.25, self._sidebar),
            (0.2, self._form),
        )
        main_column = self._wrapped(
            before + self._article() + after + self._some((0.5, self._comments)),
            ["div", "main"],
        )
        columns = [
            self._some((0.2, self._sidebar)),
            main_column,
            self._some((0.4, self._sidebar)),
        ]
        table_layout = (
            "<table><tr>"
            + "".join(f"<td>{cell}</td>" for cell in columns)
            + "</tr></table>"
        )
        middle = (
            table_layout
            if self._chance(0.12)
            else self._wrapped("".join(columns), ["div"])
        )
        top = self._some(
            (0.3, self._notice),
            (0.6, self._header),
            (0.6, self._menu),
            (0.25, self._advert),
        )
        bottom = self._some(
            (0.15, self._form), (0.85, self._footer), (0.2, self._notice)
        )
        body = self._wrapped(top + middle + bottom, ["div"])
        # Some sites wrap the whole page in a form, or name the page wrapper after one of its sections.
        wrapped_body = self._part(
            self._random.choice(["form", "header", "sidebar"]), body
        )
        return (
            f"<html><body>{wrapped_body if self._chance(0.06) else body}</body></html>"
        )

    def _article(self) -> str:
        template = self._random.choice(
            ["<p>{}</p>"] * 6
            + [f"<p{self._noise()}>{{}}</p>", "<div>{}</div>", "{}<br>"]
        )
        insert_prob = self._random.choice([0, 0.25])
        section_sizes = self._random.choice(
            [[1], [2], [3], [5], [8], [14], [30], [2, 3], [4, 2, 3]]
        )
        sections = [
            "".join(
                self._insert() * self._chance(insert_prob)
                + template.format(self._main_text())
                for _ in range(size)
            )
            for size in section_sizes
        ]
        if len(sections) > 1 or self._chance(0.25):
            tag = self._random.choice(["section", "div"])
            sections = [
                f"<{tag}{self._name(CONTENT_NAMES)}>{section}</{tag}>"
                for section in sections
            ]
        title = f"<h1>{_MAIN_TEXT_MARKER}{self._words(10)}</h1>" * self._chance(0.85)
        tag = self._random.choice(
            ["article", "article", "main"]
            if self._chance(self._tagged)
            else ["div", "section"]
        )
        if (tag == "article" or self._named == 1) and self._chance(0.25):
            title = self._part(
                "header",
                title + f'<p class="byline">{self._words(5)}</p>' * self._chance(0.5),
            )
        trailing_boilerplate = (
            self._some((0.2, self._comments), (0.2, self._sidebar))
            if self._named == 1
            else ""
        )
        body = (
            "".join(sections) + self._some((0.15, self._sharing)) + trailing_boilerplate
        )
        start_tag = f"<{tag}{self._name(CONTENT_NAMES) if tag in ('div', 'section') else self._noise()}>"
        if self._chance(0.06):
            return title + body
        is_title_outside = title.startswith("<h1>") and self._chance(0.1)
        return (
            title + start_tag if is_title_outside else start_tag + title
        ) + f"{body}</{tag}>"

    def _insert(self) -> str:
        """Return a random content or boilerplate element to insert between article paragraphs."""
        items = [
            _MAIN_TEXT_MARKER + self._words(self._random.choice([3, 20]))
            for _ in range(self._random.randint(2, 4))
        ]
        heading_tag = self._random.choice(["h2", "h2", "h3", "h4", "h5", "h6"])
        list_tag = self._random.choice(["ul", "ol"])
        kind = self._random.choice(
            ["advert", "advert", "form", "sidebar", "notice", "sharing"]
        )
        choices = [
            f"<{heading_tag}>{items[0]}</{heading_tag}>",
            f"<{list_tag}><li>{'<li>'.join(items)}</{list_tag}>",
            self._random.choice(
                ["<blockquote>{}</blockquote>", "<blockquote><p>{}</blockquote>"]
            ).format(items[0]),
            self._random.choice(
                ["<pre>{}</pre>", "<figure><figcaption>{}</figcaption></figure>"]
            ).format(items[0]),
            f"<table>{self._random.choice(['', '<thead>', '<tbody>'])}<tr><th>{'<td>'.join(items)}</table>",
            f"<dl><dt>{'<dd>'.join(items)}</dl>",
            f'<div class="{self._random.choice(BOILERPLATE_NAMES[kind])}">{self._lines(kind, 1, 2, 30)}</div>',
            f'<p class="{self._random.choice(BOILERPLATE_NAMES[kind])}">{self._wording(kind, 30)}</p>',
            f"<{_SEMANTIC_TAGS.get(kind, 'aside')}>{self._lines(kind, 1, 2, 30)}</{_SEMANTIC_TAGS.get(kind, 'aside')}>",
            self._part("advert", f'<a href="/">{self._wording("advert", 12)}</a>'),
        ]
        return self._random.choice(choices)

    def _main_text(self) -> str:
        words = self._words(150, least=100).split()
        if len(words) > 6 and self._chance(0.2):
            link_start = self._random.randrange(1, len(words))
            words.insert(link_start + self._random.randint(1, 3), "</a>")
            words.insert(link_start, '<a href="/">')
        return _MAIN_TEXT_MARKER + " ".join(words)

    def _menu(self) -> str:
        links = self._links("menu", 2)
        return f"<hr>{links}<hr>" if self._chance(0.1) else self._part("menu", links)

    def _header(self) -> str:
        title_template = self._random.choice(
            [
                "<h1>{}</h1>",
                f"<h1>{_LINK_TEMPLATE}</h1>",
                _LINK_TEMPLATE,
                "<div>{}</div>",
            ]
        )
        content = self._lines("menu", 0, 1, 10) + self._some(
            (0.6, self._menu), (0.15, self._form)
        )
        return self._part("header", title_template.format(self._words(3)) + content)

    def _footer(self) -> str:
        content = self._links("menu", 2) * self._chance(0.4) + self._lines(
            "footer", 1, 2, 25
        )
        legacy_tag = self._random.choice(["address", "center"])
        return (
            f"<{legacy_tag}>{content}</{legacy_tag}>"
            if self._chance(0.12)
            else self._part("footer", content)
        )

    def _notice(self) -> str:
        return self._part(
            "notice",
            self._lines("notice", 1, 1, 35) + ' <a href="/">OK</a>' * self._chance(0.4),
        )

    def _advert(self) -> str:
        link = f' <a href="/">{self._wording("advert", 10)}</a>'
        return self._part(
            "advert", self._random.choice([link, self._lines("advert", 1, 2, 25)])
        )

    def _sharing(self) -> str:
        return self._part("sharing", self._links("sharing", 2))

    def _form(self) -> str:
        form_html = f"<form>{self._lines('form', 0, 2, 20)}<label>{self._wording('form', 3)}</label><input></form>"
        return form_html if self._chance(0.6) else self._part("form", form_html)

    def _sidebar(self) -> str:
        description = self._lines("sidebar", 1, 3, 60) * self._chance(0.5)
        links = self._links("sidebar", 9) * (not description or self._chance(0.7))
        return self._part(
            "sidebar",
            self._heading("sidebar")
            + "".join(self._random.sample([description, links], 2)),
        )

    def _comments(self) -> str:
        tag = self._random.choice(["div", "div", "li", "article"])
        start_tag = f"<{tag}{self._name(['comment']) if self._chance(0.7) else ''}>"
        author_template = self._random.choice(
            [
                "<b>{}</b>",
                "<div>{}</div>",
                _LINK_TEMPLATE,
                "<h4>{}</h4>",
                "<p>{}</p>",
                "",
            ]
        )
        text_template = self._random.choice(
            [
                "<p>{}</p>",
                "<p>{}</p>",
                "<div>{}</div>",
                '<div class="text"><p>{}</p></div>',
            ]
        )
        reply_link = '<a href="/">Reply</a>' * self._chance(0.4)
        comments = "".join(
            f"{start_tag}{author_template.format(self._wording('comments', 2))}{text_template.format(self._words(120))}{reply_link}</{tag}>"
            for _ in range(self._random.randint(1, 6))
        )
        return self._part(
            "comments",
            self._heading("comments")
            + (f"<ol>{comments}</ol>" if tag == "li" else comments),
        )

    def _part(self, kind: str, content: str) -> str:
        if kind in _SEMANTIC_TAGS and self._chance(self._tagged):
            return f"<{_SEMANTIC_TAGS[kind]}{self._noise()}>{content}</{_SEMANTIC_TAGS[kind]}>"
        tag = self._random.choice(["div", "div", "div", "section"])
        return f"<{tag}{self._name(BOILERPLATE_NAMES[kind])}>{content}</{tag}>"

    def _wrapped(self, content: str, tags: Sequence[str]) -> str:
        for tag in self._random.choices(
            tags if self._tagged else ["div"], k=self._random.choice([0, 0, 1, 1, 2])
        ):
            attrs = (
                self._name(["content", "main"]) if self._chance(0.3) else self._noise()
            )
            content = f"<{tag}{attrs}>{content}</{tag}>"
        return content

    def _links(self, kind: str, max_words: int) -> str:
        links = [
            f'<a href="/">{self._wording(kind, max_words)}</a>'
            for _ in range(self._random.randint(1, 7))
        ]
        separator = self._random.choice([" ", " | ", "<br>", "<p>"])
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._chance(0.45)
            else separator.join(links)
        )

    def _lines(self, kind: str, least: int, most: int, max_words: int) -> str:
        template = self._random.choice(
            ["<p>{}</p>", "<p>{}</p>", "<div>{}</div>", "{}<br>", "{}<br>"]
        )
        return "".join(
            template.format(self._wording(kind, max_words))
            for _ in range(self._random.randint(least, most))
        )

    def _heading(self, kind: str) -> str:
        tag = self._random.choice(["h2", "h3", "h4"])
        return f"<{tag}>{self._wording(kind, 3)}</{tag}>" * self._chance(0.7)

    def _wording(self, kind: str, max_words: int) -> str:
        phrase = self._random.choice(PHRASES[kind])
        words = self._words(max_words)
        return self._random.choice([phrase, words, words, f"{phrase} {words}"])

    def _words(self, most: int, least: int = 1) -> str:
        words = (
            self._random.choice(self._paragraphs)
            .replace(_MAIN_TEXT_MARKER, "?")
            .split(maxsplit=most)
        )
        return escape(" ".join(words[: self._random.randint(least, most)]))

    def _name(self, semantic_names: Sequence[str]) -> str:
        return (
            f' id="{self._random.choice(semantic_names)}"' * self._chance(self._named)
            + self._noise()
        )

    def _noise(self) -> str:
        names = (
            "".join(self._random.choices(string.ascii_lowercase, k=5))
            for _ in range(self._random.randint(1, 3))
        )
        return f' class="{" ".join(names)}"' * self._chance(self._noisy)

    def _some(self, *sections: tuple[float, Callable[[], str]]) -> str:
        return "".join(
            render()
            for prob, render in self._random.sample(sections, len(sections))
            if self._chance(prob)
        )

    def _chance(self, prob: float) -> bool:
        return self._random.random() < prob
