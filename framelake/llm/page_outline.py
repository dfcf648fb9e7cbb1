"""Parse an HTML page into container elements with content scores, normalized paths and text."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

import xxhash


def _name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tag categories.
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_INLINE_TAGS = _name_set(
    """a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark
    nobr q rp rt ruby s samp script small span strike strong style sub sup time tt u var wbr"""
)
_CONTAINER_TAGS = _name_set("article body center div main section td")
_HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")
_LIST_TAGS = _name_set("div dl ol section table ul")
_BOILERPLATE_TAGS = _name_set(
    """aside audio button canvas dialog footer form header iframe menu nav
    noscript object script select style svg template textarea title video"""
)

# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "a": _name_set("a"),
    "body": _name_set("head"),
    "dd": _name_set("dd dt"),
    "dt": _name_set("dd dt"),
    "li": _name_set("li"),
    "td": _name_set("td th"),
    "th": _name_set("td th"),
    "tr": _name_set("td th tr"),
}

# Keywords in classes, ids and roles that indicate boilerplate or article content, and keywords
# that mark a class as only a modifier, as in "has-sidebar".
_BOILERPLATE_WORDS = _name_set(
    """ad ads adsbygoogle advert advertisement advertising adverts alert
    aside banner breadcrumb breadcrumbs comment commentlist comments complementary consent
    contentinfo cookie cookies copyright dialog discussion disqus foot footer gdpr header login
    masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    recommended related replies reply respond share sharing side sidebar signup social sponsor
    sponsored subscribe toolbar topbar widget"""
)
_ARTICLE_WORDS = _name_set("article content entry main post story")
_MODIFIER_WORDS = _name_set("category enabled free has no tag with without")

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_NUMBERED_SUFFIX = re.compile(r"[^\W_]*\d[^\W_]*$")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Fraction of a container's score propagated to its parent, so the innermost wrapper ranks highest.
_DECAY = 0.5
_ARTICLE_TAG_BONUS = 4.0
_ARTICLE_NAME_BONUS = 1.5
_HEADLINE_BONUS = 3.5
_FALLBACK_WEIGHT = 1e-4
_MENU_LINKS, _MENU_LINK_SHARE = 3, 0.8
_INLINE_REACH = 64


@dataclass(slots=True)
class Element:
    """An HTML element spanning text runs ``start:end`` and element indices ``number:past``."""

    tag: str
    path: int
    number: int
    start: int
    named: bool = False
    boilerplate: bool = False
    in_boilerplate: bool = False
    bonus: float = 1.0
    has_headline: bool = False
    end: int = 0
    past: int = 0
    n_chars: int = 0
    n_link_chars: int = 0
    n_links: int = 0
    prose: float = 0.0

    @property
    def score(self) -> float:
        """Content score, based on the depth-weighted length of non-link text.

        Inside boilerplate, only elements marked as article content score above zero. They stay
        eligible because the boilerplate may be just a wrapper, like a form around the whole page.
        """
        if self.boilerplate or self.in_boilerplate and self.bonus == 1:
            return 0.0
        if self.in_boilerplate and not (self.tag == "main" or self.has_headline):
            return self.prose * self.bonus * _FALLBACK_WEIGHT
        return self.prose * self.bonus * (_HEADLINE_BONUS if self.has_headline else 1)


@lru_cache(maxsize=20_000)
def _classify_element(
    tag: str, classes: str, element_id: str, role: str
) -> tuple[str, bool, float]:
    """Return an element's path segment, boilerplate flag and score multiplier.

    The segment omits parts that vary between pages: numbered suffixes and modifier classes.
    """
    words, segment_names = set(), set()
    for name in f"{classes} {element_id} {role}".split():
        name_words = {word.lower() for word in _NAME_WORD.findall(name)}
        if name_words.isdisjoint(_MODIFIER_WORDS):
            words |= name_words
            if name in (classes.split() or [element_id]):
                segment_names.add(
                    _NUMBERED_SUFFIX.sub("", name)
                    if "-" in name or "_" in name
                    else name
                )
    has_boilerplate_name = tag not in ("html", "body", "main") and not words.isdisjoint(
        _BOILERPLATE_WORDS
    )
    bonus = _ARTICLE_NAME_BONUS if tag == "main" or words & _ARTICLE_WORDS else 1.0
    return (
        ".".join([tag, *sorted(segment_names)]),
        has_boilerplate_name or tag in _BOILERPLATE_TAGS,
        _ARTICLE_TAG_BONUS if tag == "article" else bonus,
    )


class Outline(HTMLParser):
    """A parsed page. Malformed HTML is repaired roughly as a browser would, without raising."""

    def __init__(self, html: str):
        super().__init__()
        self._runs: list[str] = []
        self._elements = [Element("body", path=0, number=0, start=0)]
        self._open = self._elements.copy()
        self._n_open = Counter()
        # The newline flushes trailing text while leaving a truncated tag unparsed.
        self.feed(html + "\n")
        self._close_from(0)
        self.containers = [
            element for element in self._elements if element.tag in _CONTAINER_TAGS
        ]

    def best_path(self) -> int | None:
        """Return the path of the highest-scoring container, or None if the page has no content."""
        best = max(self.containers, key=lambda element: element.score)
        return best.path if best.score else None

    def paths(self) -> list[int]:
        """Return the distinct paths of non-boilerplate containers, in ascending order."""
        return sorted(
            {element.path for element in self.containers if not element.boilerplate}
        )

    def text_at(self, path: int) -> str | None:
        """Return the text at ``path`` with boilerplate removed, or None if the path is absent.

        Containers sharing a class are concatenated as parts of one article. If the matches have
        no class or id, only the highest-scoring one is used.
        """
        matches = [
            element
            for element in self.containers
            if element.path == path and not element.boilerplate
        ]
        if not matches:
            return None
        if not matches[0].named:
            matches = [max(matches, key=lambda element: element.score)]
        return " ".join(
            word for container in matches for word in self._text_of(container).split()
        )

    def _text_of(self, container: Element) -> str:
        runs = []
        start = container.start
        index = container.number + 1
        while index < container.past:
            descendant = self._elements[index]
            index = index + 1
            if descendant.boilerplate:
                runs += self._runs[start : descendant.start]
                start, index = descendant.end, descendant.past
        return "".join(runs + self._runs[start : container.end])

    def handle_starttag(self, tag, attrs):
        if tag not in _INLINE_TAGS:
            if self._n_open["p"]:
                self._close_nearby(("p",))
            self._runs.append(" ")
        while tag in _IMPLIED_END_TAGS and self._close_nearby(_IMPLIED_END_TAGS[tag]):
            pass
        if tag not in _VOID_TAGS and tag not in ("html", "body"):
            self._open_element(tag, dict(attrs))

    def handle_endtag(self, tag):
        if tag in _INLINE_TAGS:
            self._close_nearby((tag,))
            return
        if self._n_open[tag]:
            depths = reversed(range(len(self._open)))
            self._close_from(
                next(depth for depth in depths if self._open[depth].tag == tag)
            )
        self._runs.append(" ")

    def handle_data(self, data):
        self._runs.append(data)
        element = self._open[-1]
        n_chars = len(data.strip())
        element.n_chars += n_chars
        if self._n_open["a"]:
            element.n_link_chars += n_chars
        else:
            element.prose += n_chars

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i, report)

    def _open_element(self, tag: str, attributes: dict[str, str | None]) -> None:
        get_attr, parent = attributes.get, self._open[-1]
        # Ignore heading ids, which just repeat the heading text.
        element_id = "" if tag in _HEADING_TAGS else get_attr("id") or ""
        segment, is_boilerplate, bonus = _classify_element(
            tag, get_attr("class") or "", element_id, get_attr("role") or ""
        )
        is_hidden = "hidden" in attributes or bool(
            get_attr("style") and _HIDDEN_STYLE.search(get_attr("style"))
        )
        element = Element(
            tag,
            path=xxhash.xxh3_64_intdigest(segment.encode(), parent.path) >> 1,
            number=len(self._elements),
            start=len(self._runs),
            named=segment != tag,
            boilerplate=is_boilerplate or is_hidden,
            in_boilerplate=parent.boilerplate or parent.in_boilerplate,
            bonus=bonus,
            has_headline=tag == "h1",
            n_links=int(tag == "a"),
        )
        self._elements.append(element)
        self._open.append(element)
        self._n_open[tag] += 1

    def _close_nearby(self, tags) -> bool:
        """Close the innermost element in ``tags`` if only inline elements are open inside it."""
        for depth in range(
            len(self._open) - 1, max(len(self._open) - _INLINE_REACH, 0), -1
        ):
            if self._open[depth].tag in tags:
                self._close_from(depth)
                return True
            if self._open[depth].tag not in _INLINE_TAGS:
                break
        return False

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            self._n_open[element.tag] -= 1
            element.end, element.past = len(self._runs), len(self._elements)
            if element.tag in _LIST_TAGS and element.n_links >= _MENU_LINKS:
                is_menu = element.n_link_chars >= _MENU_LINK_SHARE * element.n_chars
                element.boilerplate |= is_menu and not element.has_headline
            if self._open and not element.boilerplate:
                parent = self._open[-1]
                is_container = element.tag in _CONTAINER_TAGS
                parent.n_chars += element.n_chars
                parent.n_link_chars += element.n_link_chars
                parent.n_links += element.n_links
                parent.prose += element.prose * (_DECAY if is_container else 1)
                parent.has_headline |= element.has_headline and not is_container
