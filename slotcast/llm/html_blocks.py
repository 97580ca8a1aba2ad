"""Parse an HTML page into text blocks within nested containers, and score the containers. Runs on executors.

Tags and class names that suggest *boilerplate*, such as menus and comments, do not remove content by themselves. They
lower a container's score, and the container is excluded only if it is nested inside the selected one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

# Elements that group text blocks, elements that form a single block, and void elements (no end tag).
_CONTAINER_TAGS = set(
    "article aside center details div dl fieldset footer form header main nav section table td".split()
)
_PARAGRAPH_TAGS = set(
    "address blockquote caption dd dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup li ol p pre summary th tr ul".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BREAK_TAGS = _CONTAINER_TAGS | _PARAGRAPH_TAGS | {"br", "hr"}
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Landmark elements and roles that HTML defines as non-article content, and elements that render no prose.
_LANDMARK_NAMES = set(
    "aside banner complementary contentinfo footer menu nav navigation".split()
)
_CONTROL_TAGS = set("button dialog select svg template".split())
# Class and id keywords that indicate boilerplate, article content, or just the layout of the preceding keyword.
_BOILERPLATE_WORDS = set(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent cookie cookies
    dialog footer header masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    related replies share sidebar social sponsor sponsored subscribe""".split()
)
_ARTICLE_WORDS = set("article content entry main post story".split())
_LAYOUT_WORDS = _ARTICLE_WORDS | set(
    """area articles bar block body bottom box buttons container form inner item left links list posts right section
    signup slot stories text thread top unit widget wrap wrapper""".split()
)
# A class such as "has-sidebar" describes the element's context, not the element itself.
_DESCRIPTIVE_PREFIXES = ("has-", "no-", "with-", "tag-", "category-")

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (iframe|noscript|script|style|textarea|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*) ((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*) (?:>|\Z)
           | [!?/][^>]*(?:>|\Z) )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_RELEVANT_ATTRIBUTE_PATTERN = re.compile("class|id|role|style|hidden", re.IGNORECASE)

# A container outscores its best child if the child holds under 60% of its text or lacks its headline.
_SCORE_DECAY = 0.6
_HEADLINE_BONUS = 1.75
_ARTICLE_BONUS = 1.5
# Score multipliers inside an element that is marked as boilerplate, and inside one that may be boilerplate.
_BOILERPLATE_WEIGHT = 0.02
_AMBIGUOUS_WEIGHT = 0.5
# Longer paths are replaced by their digest before the next segment is appended, so deep nesting takes linear time.
_MAX_LITERAL_PATH_CHARS = 200


@dataclass(eq=False, slots=True)
class Container:
    """All elements of a page that share a normalised ``path``, such as ``/main/div.post/``."""

    path: str
    parent: Container | None = None
    tag: str = ""
    is_furniture: bool = False
    credit: float = 1.0
    in_article: bool = False


class TextBlock(NamedTuple):
    container: Container
    text: str
    link_chars: int
    is_headline: bool


class ParsedPage(NamedTuple):
    """A page's ``containers`` keyed by path, parents before children, and its text ``blocks`` in document order."""

    containers: dict[str, Container]
    blocks: list[TextBlock]

    def texts(self, path: str) -> list[str]:
        """Return the text of each block under ``path``, excluding nested boilerplate."""
        selected = {self.containers[path]}
        for container in self.containers.values():
            if container.parent in selected and not container.is_furniture:
                selected.add(container)
        return [block.text for block in self.blocks if block.container in selected]

    def scores(self) -> Counter[str]:
        """Score each path that has ``texts`` by their length, decayed by nesting depth.

        Link text is penalised, except in containers marked as an article, where it counts at half weight.
        """
        totals = Counter()
        decayed = Counter()
        with_headline = set()
        for container, text, link_chars, is_headline in self.blocks:
            totals[container] += (
                len(text) - (0.5 if container.in_article else 1.5) * link_chars
            )
            with_headline.update([container] * is_headline)
        decayed.update(totals)
        for container in reversed(self.containers.values()):
            if container in totals and container.parent and not container.is_furniture:
                totals[container.parent] += totals[container]
                decayed[container.parent] += _SCORE_DECAY * decayed[container]
                with_headline.update([container.parent] * (container in with_headline))
        scores = Counter()
        for container in totals:
            text_score = (
                _ARTICLE_BONUS * totals[container]
                if container.tag == "article"
                else decayed[container]
            )
            bonus = (
                _HEADLINE_BONUS
                if container.parent and container in with_headline
                else 1
            )
            weight = min(
                container.credit, _BOILERPLATE_WEIGHT if container.is_furniture else 1
            )
            scores[container.path] = text_score * bonus * weight
        return scores


class _Element(NamedTuple):
    tag: str
    container: Container
    is_mute: bool


class _ElementTraits(NamedTuple):
    """An element's path segment, without ids and numbers, and the traits inferred from its tag and attributes."""

    step: str
    is_hidden: bool
    is_header: bool
    is_furniture: bool
    credit: float
    is_article: bool


def parse_page(html: str) -> ParsedPage:
    """Parse HTML, tolerating malformed markup as a browser does. Text in hidden elements and controls is skipped."""
    page = ParsedPage({"/": Container("/")}, [])
    open_counts = Counter()
    stack = [_Element("", page.containers["/"], False)]
    parts = []
    link_chars = 0
    in_link = False
    for text, closing, tag, attributes in _tokenize_html(html):
        if text and not stack[-1].is_mute:
            parts.append(unescape(text))
            link_chars += len(parts[-1].strip()) * in_link
        if parts and tag in _BREAK_TAGS:
            if joined := " ".join("".join(parts).split()):
                page.blocks.append(
                    TextBlock(
                        stack[-1].container,
                        joined,
                        min(link_chars, len(joined)),
                        open_counts["h1"] > 0,
                    )
                )
            parts, link_chars = [], 0
        if tag == "a" or (closing and tag in _CONTAINER_TAGS):
            in_link = not closing and "href" in attributes.lower()
        if closing:
            remaining = open_counts[tag] - 1
            while open_counts[tag] > remaining >= 0:
                open_counts[stack.pop().tag] -= 1
        elif tag not in _VOID_TAGS:
            while (tag in _BREAK_TAGS and stack[-1].tag == "p") or stack[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                open_counts[stack.pop().tag] -= 1
            if element := _open_element(
                page, stack[-1], tag, attributes, in_code=open_counts["pre"] > 0
            ):
                stack.append(element)
                open_counts[tag] += 1
    return page


def _tokenize_html(html: str) -> Iterator[tuple[str, str, str, str]]:
    """Yield each tag with its preceding text, then a final ``br``. Comments, scripts and styles have no tag name."""
    end = 0
    for match in _MARKUP_PATTERN.finditer(html):
        _, closing, tag, attributes = match.groups("")
        yield html[end : match.start()], closing, tag.lower(), attributes
        end = match.end()
    yield html[end:], "", "br", ""


def _open_element(
    page: ParsedPage, enclosing: _Element, tag: str, attributes: str, in_code: bool
) -> _Element | None:
    """Return the element opened by a start tag, or None for an inline element that does not affect extraction."""
    traits = _classify_element(tag, attributes)
    parent = enclosing.container
    if tag not in _BREAK_TAGS:
        skip_text = (
            enclosing.is_mute
            or traits.is_hidden
            or (traits.is_furniture and not in_code)
        )
        return (
            _Element(tag, parent, True)
            if skip_text and not attributes.endswith("/")
            else None
        )
    if traits.is_header and parent.in_article:
        traits = traits._replace(is_furniture=False, credit=1.0)
    if tag not in _CONTAINER_TAGS and not traits.is_furniture:
        return _Element(tag, parent, enclosing.is_mute or traits.is_hidden)

    prefix = parent.path
    if len(prefix) > _MAX_LITERAL_PATH_CHARS:
        prefix = f"/#{blake2b(prefix.encode(), digest_size=12).hexdigest()}/"
    path = f"{prefix}{traits.step}{'!' * traits.is_furniture}/"
    if path not in page.containers:
        weight = 1.0 if tag == "main" else min(parent.credit, traits.credit)
        in_article = not traits.is_furniture and (
            parent.in_article or traits.is_article
        )
        page.containers[path] = Container(
            path, parent, tag, traits.is_furniture, weight, in_article
        )
    return _Element(tag, page.containers[path], enclosing.is_mute or traits.is_hidden)


def _classify_element(tag: str, attributes: str) -> _ElementTraits:
    attrs, segment, name_tokens = {}, tag, []
    if _RELEVANT_ATTRIBUTE_PATTERN.search(attributes):
        attrs = {
            name: "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
        }
        classes = [
            name
            for name in attrs.get("class", "").split()
            if not name.startswith(_DESCRIPTIVE_PREFIXES)
        ]
        segment = ".".join(
            [tag, *sorted({re.sub(r"[\d./]+", "#", name) for name in classes})]
        )
        # Only use the ids of containers and lists, since a heading's id just repeats its text.
        element_id = (
            attrs.get("id", "") if tag in _CONTAINER_TAGS or tag in ("ol", "ul") else ""
        )
        name_tokens = [
            re.findall("[a-z]+", name)
            for name in (*classes, element_id)
            if tag not in ("html", "body", "main")
        ]
    head_words = {
        _find_head_word(words, is_inline=tag not in _BREAK_TAGS)
        for words in name_tokens
    }
    boilerplate = head_words & _BOILERPLATE_WORDS | {"header"} & {tag}
    if tag in _LANDMARK_NAMES or attrs.get("role") in _LANDMARK_NAMES:
        boilerplate, weight = {"landmark"}, 0.0
    elif boilerplate:
        weight = _BOILERPLATE_WEIGHT
    else:
        is_ambiguous = tag == "form" or any(
            not _BOILERPLATE_WORDS.isdisjoint(words) for words in name_tokens
        )
        weight = _AMBIGUOUS_WEIGHT if is_ambiguous else 1.0
    is_hidden = (
        tag in _CONTROL_TAGS
        or "hidden" in attrs
        or "display:none" in attrs.get("style", "").replace(" ", "")
    )
    is_article = tag in ("article", "main") or not _ARTICLE_WORDS.isdisjoint(head_words)
    return _ElementTraits(
        segment,
        is_hidden,
        boilerplate == {"header"},
        bool(boilerplate) or tag == "form",
        weight,
        is_article,
    )


def _find_head_word(words: list[str], is_inline: bool) -> str | None:
    """Return the head word of a class or id: "comment" for "post-comment-list", but "open" for "comments-open".

    Return None for a wrapper around an article and other content. Class names on inline elements often serve other
    purposes, such as syntax highlighting, so they count only if they contain a single keyword.
    """
    keywords = [word for word in words if word not in _LAYOUT_WORDS] or words[:1]
    if (
        not keywords
        or (is_inline and keywords[1:])
        or (words[0] in _ARTICLE_WORDS and words[-1].startswith("wrap"))
    ):
        return None
    return keywords[-1]
