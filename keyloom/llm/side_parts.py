"""Derive layout labels and boilerplate hints for HTML elements from their markup.

This module removes no elements. ``articles`` weighs each hint against the element's content across the host's pages.
"""

from __future__ import annotations

import re
from enum import IntEnum

from keyloom.llm.dom import HEADING_TAGS, PROSE_TAGS, Node, iter_text_blocks

# Tags and class, id or role keywords that indicate boilerplate or article content.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
SIDE_NAMES = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies disqus footer gdpr header masthead menu modal
    nav navbar navigation newsletter notice pagination popup promo related replies respond share sharing sidebar
    social sponsor sponsored subscribe toolbar""".split()
)
ARTICLE_TAGS = ("article", "main")
ARTICLE_NAMES = frozenset("article entry post story".split())
# Generic suffixes skipped when finding the head word of a name, as in "comment-list" or "story-body".
GENERIC_NAMES = frozenset(
    """area articles bar block body bottom box buttons container content inner item items left links list panel posts
    right section slot stories text thread top unit widget wrap wrapper""".split()
)
# Captions above reader comments, ads and teasers, in English, German, French and Spanish.
BOILERPLATE_CAPTION_PATTERN = re.compile(
    r"""(?: (?:\d+\ |readers?'?\ |user\ )? (?:comments?|replies|(?:leser)?kommentare?|commentaires?|comentarios?)
          | advertisement | sponsored(?:\ content)? | anzeige | werbung | publicité | publicidad
          | related\ (?:articles|posts|stories)
        ) (?:\ \(\d+\))? :?""",
    re.IGNORECASE | re.VERBOSE,
)
WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as "has-sidebar", "tag-social" or "ad-free" do not identify an element's purpose.
MODIFIER_PATTERN = re.compile(
    r"(?:has|no|with|without|tag|category)[-_].*|.+[-_](?:free|enabled|disabled)|odd|even"
)


class BoilerplateHint(IntEnum):
    """How strongly an element's markup indicates boilerplate."""

    NONE = 0
    SUGGESTED = 1
    """A boilerplate keyword appears in a name that describes something else, as in "related-work"."""
    DECLARED = 2
    """The tag or caption indicates boilerplate, or a name's head word does and none indicates an article."""


def describe(
    tag: str, classes: str, ids: str
) -> tuple[tuple[str, ...], BoilerplateHint]:
    """Return an element's layout label tokens and its boilerplate hint.

    Ids are unique and often derived from the element's text, so they only label containers that have no class.
    Heading ids are ignored entirely.
    """
    class_names = _tokenize_attribute(classes)
    id_names = [] if tag in HEADING_TAGS else _tokenize_attribute(ids)
    label = tuple(
        dict.fromkeys(
            word
            for name in (class_names or (id_names if tag not in PROSE_TAGS else []))
            for word in name
        )
    )
    words = {word for name in class_names + id_names for word in name}
    head_words = {
        next((word for word in reversed(name) if word not in GENERIC_NAMES), "")
        for name in class_names + id_names
    }
    boilerplate_words = SIDE_NAMES - {"header"} if tag in ("th", "tr") else SIDE_NAMES
    if (
        tag in BOILERPLATE_TAGS
        or head_words & boilerplate_words
        and not head_words & ARTICLE_NAMES
    ):
        return label, BoilerplateHint.DECLARED
    return label, (
        BoilerplateHint.SUGGESTED if words & boilerplate_words else BoilerplateHint.NONE
    )


def has_boilerplate_caption(node: Node) -> bool:
    """Check whether a container starts with a caption such as "Advertisement" or "3 comments"."""
    if (
        node.tag not in ("div", "section")
        or (first_child := node.children[0]).tag not in PROSE_TAGS
    ):
        return False
    # A non-heading caption applies only to its next sibling.
    is_caption = first_child.tag in HEADING_TAGS or len(node.children) <= 2
    return is_caption and bool(
        BOILERPLATE_CAPTION_PATTERN.fullmatch(
            next(iter_text_blocks([first_child])).text
        )
    )


def _tokenize_attribute(attribute: str) -> list[list[str]]:
    names = (
        WORD_PATTERN.findall(name)
        for name in attribute.split()
        if not MODIFIER_PATTERN.fullmatch(name)
    )
    return [[word.lower() for word in name] for name in names if name]
