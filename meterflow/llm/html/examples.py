"""Generate labelled training pages without manual annotation.

Pages with semantic article markup are labelled from that markup. To generalize to the many pages
without it, sampled prose is also inserted into synthetic layouts whose labels are known by
construction. Articles, ads and comments draw on the same prose, forcing the model to rely on
structure and context. Some regions have no informative name, as on a site in another language,
and some wrappers have a misleading one.
"""

from collections.abc import Callable, Iterator, Sequence
from html import escape
from random import Random
from typing import NamedTuple

from meterflow.llm.html.blocks import BlockParser, Page


class Example(NamedTuple):
    """A training page with one label per block (True for main text)."""

    page: Page
    labels: list[bool]


class _Region(NamedTuple):
    """A page region type with its semantic tags, common class names and boilerplate phrases."""

    tags: tuple[str, ...]
    names: tuple[str, ...]
    phrases: tuple[str, ...] = ()


_ARTICLE = _Region(
    ("article", "article", "main"),
    (
        "article",
        "article-body",
        "content",
        "main-content",
        "post",
        "entry-content",
        "story",
    ),
)
_HEADER = _Region(
    ("header",), ("header", "masthead", "topbar", "logo"), ("Welcome to", "Sign in")
)
_MENU = _Region(
    ("nav",), ("nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs")
)
_NOTICE = _Region(
    ("dialog",),
    (
        "notice",
        "cookie",
        "cookies",
        "consent",
        "gdpr",
        "alert",
        "popup",
        "modal",
        "hidden",
    ),
    (
        "We use cookies to improve your experience.",
        "By using this site you accept our terms.",
    ),
)
_SIDEBAR = _Region(
    ("aside",),
    (
        "sidebar",
        "side",
        "widget",
        "related",
        "recommended",
        "popular",
        "teaser",
        "complementary",
    ),
    ("Related articles", "Most read", "You may also like"),
)
_ADVERT = _Region(
    ("aside",),
    ("ad", "ads", "advert", "advertisement", "banner", "promo", "sponsor", "sponsored"),
    ("Advertisement", "Sponsored", "Buy now!"),
)
_SHARING = _Region(
    ("nav",), ("share", "sharing", "social", "tags", "pagination", "pager")
)
_FORM = _Region(
    ("form",),
    ("form", "newsletter", "subscribe", "signup", "login", "search"),
    ("Subscribe to our newsletter", "Your email address", "Search"),
)
_COMMENTS = _Region(
    (),
    ("comments", "comment", "replies", "reply", "discussion", "responses", "disqus"),
    ("Comments", "Leave a reply", "Reader comments"),
)
_FOOTER = _Region(
    ("footer",),
    ("footer", "foot", "copyright", "legal", "contentinfo", "colophon"),
    ("© All rights reserved.", "Copyright", "Privacy policy · Terms of use · Contact"),
)
# Tokens that indicate boilerplate within an article. Headers are excluded: they hold the headline.
_BOILERPLATE_NAMES = frozenset(
    name
    for region in (
        _MENU,
        _NOTICE,
        _SIDEBAR,
        _ADVERT,
        _SHARING,
        _FORM,
        _COMMENTS,
        _FOOTER,
    )
    for name in (*(f"<{tag}>" for tag in region.tags), *region.names)
)
# Generic class names that do not identify a region.
_NEUTRAL_NAMES = tuple(
    "area block body box col container inner item list row section site text wrapper".split()
)
# Words that turn a region name into a page layout name, as in "sidebar-layout".
_LAYOUT_NAMES = ("layout", "page", "template", "theme", "grid")
# Article class words that also appear in boilerplate, as in "related-post" and "comment-content".
_CONTENT_LIKE_NAMES = ("article", "content", "entry", "main", "post", "story")
_HEADLINE_NAMES = ("entry-header", "article-header", "post-header", "headline", "title")


def self_labelled(page: Page) -> Example | None:
    """Derive block labels from a page's semantic markup.

    Returns None unless the page has a single article (or, with no articles, a single main element)
    that contains main text.
    """
    containers = page.containers["article"] or page.containers["main"]
    if len(containers) != 1:
        return None
    is_main = [False] * len(page.names)
    is_main[containers[0]] = True
    for node in range(containers[0] + 1, page.ends[containers[0]]):
        is_boilerplate = not _BOILERPLATE_NAMES.isdisjoint(page.names[node])
        is_main[node] = is_main[page.parents[node]] and not is_boilerplate
    labels = [is_main[block.node] for block in page.blocks]
    return Example(page, labels) if any(labels) else None


class _MarkupStyle(NamedTuple):
    """Markup settings for a synthetic page.

    Attributes:
        anonymity: Probability that a boilerplate region has no identifying tag or class.
        is_marked: Whether the article has an identifying tag or class. If not, anonymous
            boilerplate is made recognizable from its content.
        clutter: Multiplier on the probability of including each boilerplate region.
    """

    anonymity: float = 0
    is_marked: bool = True
    clutter: float = 1


class LayoutGenerator:
    """Generates synthetic pages with random layouts from paragraphs of prose."""

    def __init__(self, paragraphs: Sequence[str], seed: int):
        self._prose = paragraphs
        self._random = Random(seed)

    def example(self) -> Example:
        """Generate one labelled synthetic page."""
        parser, labels = BlockParser(), []
        for markup, is_main in self._page():
            parser.feed(markup)
            labels += [is_main] * (len(parser.page.blocks) - len(labels))
        parser.close()
        return Example(parser.page, labels)

    def _page(self) -> Iterator[tuple[str, bool]]:
        if self._chance(0.03):
            region = self._random.choice(
                [_MENU, _NOTICE, _SIDEBAR, _ADVERT, _COMMENTS, _FOOTER]
            )
            yield self._furniture([region], 1) + self._furniture(
                [_MENU, _FORM, _FOOTER], 0.2
            ), False
            return
        anonymous_prob = self._random.choice([0, 0, 0.3, 0.6, 1])
        style = _MarkupStyle(
            anonymous_prob,
            self._chance(0.75),
            self._random.choice([0, 0.5, 1, 1, 1, 1.5]),
        )
        article_tags = self._wrapper(_ARTICLE, is_anonymous=not style.is_marked)
        may_mislead = article_tags[0].startswith(("<article", "<main"))
        outer = self._frame(True)
        middle = self._frame(may_mislead)
        inner = self._frame(may_mislead)
        if self._chance(0.15):
            middle = "<main>", "</main>"

        yield outer[0] + self._furniture(
            [_NOTICE, _HEADER, _MENU, _MENU, _FORM], 0.4, style
        ), False
        yield middle[0] + self._furniture([_MENU, _ADVERT, _SIDEBAR], 0.3, style), False
        yield inner[0], False
        is_headline_outside = self._chance(0.1)
        yield self._element("h1", self._words(12)) if is_headline_outside else "", True
        yield article_tags[0], False
        yield (
            self._headline() if not is_headline_outside and self._chance(0.8) else ""
        ), True
        yield from self._article()
        yield article_tags[1] + inner[1], False
        yield self._furniture(
            [_SHARING, _COMMENTS, _SIDEBAR, _ADVERT, _FORM], 0.3, style
        ), False
        yield middle[1] + self._furniture(
            [_MENU, _FOOTER, _FOOTER, _NOTICE], 0.35, style
        ), False

    def _frame(self, may_mislead: bool) -> tuple[str, str]:
        """Return the tags of an optional article wrapper, which may have a boilerplate-like name."""
        if self._chance(0.6):
            return "", ""
        tag = self._random.choice(["div", "div", "section"])
        words = [self._random.choice([*_NEUTRAL_NAMES, *_LAYOUT_NAMES, "content"])]
        if may_mislead and self._chance(0.25):
            tag = "form"
            words = self._random.choice([words, ["main", "form"], []])
        elif may_mislead and self._chance(0.6):
            region = self._random.choice(
                [_SIDEBAR] * 3 + [_HEADER, _MENU, _ADVERT, _FOOTER]
            )
            words.insert(
                self._random.randrange(2), self._random.choice(region.names[:4])
            )
        return f'<{tag} class="{"-".join(words)}">', f"</{tag}>"

    def _headline(self) -> str:
        headline = self._element(
            self._random.choice(["h1", "h1", "h1", "h2"]), self._words(12)
        )
        if self._chance(0.65):
            return headline
        lead = self._paragraph() if self._chance(0.3) else ""
        tag = self._random.choice(["header", "div"])
        class_name = self._random.choice(_HEADLINE_NAMES)
        class_name = "" if tag == "header" and self._chance(0.6) else class_name
        return f'<{tag} class="{class_name}">{headline}{lead}</{tag}>'

    def _article(self) -> Iterator[tuple[str, bool]]:
        for _ in range(self._random.choice([1, 1, 2, 2, 3, 5, 12])):
            yield self._passage(), True
            yield self._furniture(
                [_ADVERT, _SIDEBAR, _FORM, _NOTICE, _SHARING], 0.04
            ), False
        if self._chance(0.2):
            # Inside the article, even a boilerplate phrase or a single word counts as main text.
            phrases = (
                *_FOOTER.phrases,
                *_NOTICE.phrases,
                *_ADVERT.phrases,
                *[self._words(1)] * 4,
            )
            yield self._element("p", self._random.choice(phrases)), True
        yield self._furniture([_SHARING, _FOOTER, _COMMENTS, _COMMENTS], 0.12), False

    def _passage(self) -> str:
        match self._random.randrange(20):
            case 0 | 1:
                heading = self._element(
                    f"h{self._random.randint(2, 6)}", self._words(8)
                )
                return heading + self._paragraph()
            case 2:
                items = self._several(4, lambda: self._element("li", self._words(20)))
                return self._element(self._random.choice(["ul", "ol"]), items)
            case 3:
                cell_tag = self._random.choice(["td", "td", "th"])
                cells = self._several(
                    4, lambda: self._element(cell_tag, self._words(6))
                )
                return f"<table><tbody><tr>{cells}</tr></tbody></table>"
            case 4 | 5:
                tag = self._random.choice(
                    ["blockquote", "pre", "div", "section", "figure", "dd"]
                )
                return self._element(
                    tag, self._random.choice([self._paragraph, self._words])()
                )
            case 6:
                class_name = self._random.choice(_NEUTRAL_NAMES)
                return f'<div class="{class_name}">{self._several(3, self._paragraph)}</div>'
            case 7:
                return f"<p>{self._words()} {self._link()} {self._words()}</p>"
            case 8:
                return self._several(3, lambda: f"{self._words()}<br>")
        return self._paragraph()

    def _furniture(
        self,
        regions: list[_Region],
        probability: float,
        style: _MarkupStyle = _MarkupStyle(),
    ) -> str:
        markup = ""
        for region in self._random.sample(regions, len(regions)):
            if self._chance(probability * style.clutter):
                is_anonymous = self._chance(style.anonymity)
                start_tag, end_tag = self._wrapper(region, is_anonymous)
                needs_cue = is_anonymous and not style.is_marked
                markup += (
                    start_tag + self._filling(region, needs_cue, is_anonymous) + end_tag
                )
        return markup

    def _filling(self, region: _Region, needs_cue: bool, is_anonymous: bool) -> str:
        """Generate a region's content. ``needs_cue`` forces links or a boilerplate phrase."""
        phrase = self._random.choice(region.phrases or ("",))
        if not phrase and (needs_cue or self._chance(0.8)):
            return self._links()
        if region is _HEADER and not is_anonymous and self._chance(0.5):
            tagline = self._paragraph() if self._chance(0.6) else ""
            return self._element("h1", self._words(5)) + tagline
        if not needs_cue and self._chance(0.5 if is_anonymous else 0.3):
            return self._several(4, self._paragraph)
        if region is _COMMENTS:
            tags = ["div", "li"] if is_anonymous else ["div", "li", "article"]
            tag, max_comments = self._random.choice(tags), self._random.choice(
                [3, 3, 12]
            )
            title = f"<h3>{phrase if needs_cue or self._chance(0.5) else self._words(3)}</h3>"
            comments = self._several(
                max_comments, lambda: self._element(tag, self._paragraph())
            )
            return title + comments if needs_cue or self._chance(0.5) else comments
        match self._random.randrange(3 if needs_cue else 8):
            case 0:
                return f"{phrase} {self._words(8)}"
            case 1:
                return f"<p>{phrase} {self._link()}</p>"
            case 2:
                return f"<h3>{phrase}</h3>{self._links()}"
            case 3:
                return self._words()
            case 4 | 5:
                return self._several(2, self._passage)
        tag = self._random.choice(
            ["h2", "h3", "label"] if is_anonymous else ["h1", "h2", "label"]
        )
        teaser = self._element(tag, self._words(6)) + self._several(2, self._paragraph)
        is_article = region is _SIDEBAR and not is_anonymous and tag != "h1"
        return self._element("article", teaser) if is_article else teaser

    def _wrapper(self, region: _Region, is_anonymous: bool) -> tuple[str, str]:
        tag = self._random.choice(["div", "div", "div", "div", "section", "td"])
        class_names = self._random.sample(
            _NEUTRAL_NAMES, self._random.choice([0, 0, 1, 2])
        )
        if (
            not is_anonymous
            and region.tags
            and self._chance(0.6 if region is _ARTICLE else 0.4)
        ):
            tag = self._random.choice(region.tags)
        elif not is_anonymous:
            class_names.append(self._random.choice(region.names))
        if not is_anonymous and self._chance(0.2):
            class_names.append(self._random.choice(_CONTENT_LIKE_NAMES))
        start_tag = f'<{tag} class="{self._random.choice(" -").join(class_names)}">'
        return (
            (f"<table><tr>{start_tag}", "</table>")
            if tag == "td"
            else (start_tag, f"</{tag}>")
        )

    def _links(self) -> str:
        if self._chance(0.5):
            return " | ".join(self._link() for _ in range(4))
        return self._element(
            "ul", self._several(6, lambda: self._element("li", self._link()))
        )

    def _paragraph(self) -> str:
        return self._element("p", self._words(self._random.choice([1, 6, 80, 80, 150])))

    def _link(self) -> str:
        return self._element("a", self._words(self._random.choice([2, 8])))

    def _words(self, max_words: int = 80) -> str:
        count = self._random.randint(1, max_words)
        return escape(
            " ".join(self._random.choice(self._prose).split(maxsplit=count)[:count])
        )

    def _several(self, max_count: int, factory: Callable[[], str]) -> str:
        return "".join(factory() for _ in range(self._random.randint(1, max_count)))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    @staticmethod
    def _element(tag: str, content: str) -> str:
        return f"<{tag}>{content}</{tag}>"
