"""Markup and text features for classifying HTML text blocks as content or boilerplate."""

import re
from dataclasses import dataclass

from geomart.llm.html_blocks import HEADING_TAGS, Block, Element, Page

# Tags, ARIA roles and class/id keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs comment commentlist "
    "comments consent cookie cookies copyright disclaimer discussion disqus foot footer gdpr header legal login "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination paywall popup promo recommended "
    "related replies reply respond share sharing side sidebar signup social sponsor sponsored subscribe toolbar "
    "topbar trending widget".split()
)

# Class/id keywords that indicate an article container.
CONTENT_WORDS = frozenset("article content entry main post story".split())

# Class/id keywords that only describe a container's position or layout.
LAYOUT_WORDS = frozenset(
    "area articles bar block bottom box buttons container form left links list main page posts reader right section "
    "site slot stories top unit user wrap wrapper".split()
)

# Each markup signal's contribution to the log odds that a block is content.
FURNITURE = -14.0
DECLARED = 7.0
GUESSED = 4.0
HEADLINE = 12.0
LINK_LIST = -6.0

# Initial (untrained) weights of the text features. Each feature ranges from 0 to 1.
TEXT_PRIOR = {
    "bias": -2.0,
    "length": 4.2,
    "links": -4.0,
    "sentence": 1.0,
    "heading": 1.0,
    "notice": -3.0,
}

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# A boilerplate keyword concatenated with layout keywords, e.g. "adslot".
_LAYOUT_PATTERN = "|".join(sorted(LAYOUT_WORDS))
_BOILERPLATE_COMPOUND_PATTERN = re.compile(
    f"(?:{_LAYOUT_PATTERN})?({'|'.join(sorted(BOILERPLATE_WORDS))})(?:{_LAYOUT_PATTERN})?"
)

# Names that describe a state or topic, or are auto-generated.
_IGNORED_NAME_PATTERN = re.compile(r"^(has|with|no|is|tag|category)-|[0-9][A-Za-z]")

# Captions of boilerplate sections, and common phrases in site notices.
_BOILERPLATE_CAPTION_PATTERN = re.compile(
    r"(\d+ )?(advertisement|comentarios|commentaires|kommentare|(reader )?comments?|replies|responses|sponsored"
    r"|leave a (comment|reply)|most (popular|read)|related( articles| posts| stories)?|share this)( \(\d+\))?:?",
    re.IGNORECASE,
)
_NOTICE_PATTERN = re.compile(
    r"©|all rights reserved|cookies|privacy policy|terms of (use|service)|subscribe|advertisement"
)
_MAX_NOTICE_LENGTH = 300
_MIN_PARAGRAPH_LENGTH = 80


@dataclass(frozen=True, slots=True)
class BlockFeatures:
    """A block's markup score (log odds) and its text features, in ``TEXT_PRIOR`` order."""

    markup: float
    features: tuple[float, ...]


def _tokenize_names(names: str | None) -> set[str]:
    relevant_names = (
        name for name in (names or "").split() if not _IGNORED_NAME_PATTERN.search(name)
    )
    return {
        word.lower()
        for name in relevant_names
        for word in _NAME_WORD_PATTERN.findall(name)
    }


def _extract_role_words(element: Element, heading: str) -> set[str]:
    """Extract an element's role keywords, ignoring an id that just names the topic of its opening ``heading``."""
    if not element.attributes or element.tag in ("html", "body"):
        return set()
    class_words, id_words, itemprop_words = (
        _tokenize_names(element.attributes.get(key))
        for key in ("class", "id", "itemprop")
    )
    is_topic = (
        id_words - BOILERPLATE_WORDS - LAYOUT_WORDS - CONTENT_WORDS
        and id_words == _tokenize_names(heading)
    )
    words = (
        class_words | itemprop_words
        if is_topic
        else class_words | itemprop_words | id_words
    )
    return {
        (
            compound[1]
            if (compound := _BOILERPLATE_COMPOUND_PATTERN.fullmatch(word))
            else word
        )
        for word in words
    }


def _is_main(element: Element) -> bool:
    return element.tag == "main" or element.attributes.get("role") == "main"


def _find_first_blocks(page: Page) -> dict[int, int]:
    """Map each element that contains blocks to the index of its first block."""
    first_blocks = {}
    for block_index, block in enumerate(page.blocks):
        element_index = block.element
        while element_index not in first_blocks:
            first_blocks[element_index] = block_index
            element_index = page.elements[element_index].parent
    return first_blocks


def _find_captioned_containers(page: Page, first_blocks: dict[int, int]) -> set[int]:
    """Find elements whose first block is a boilerplate caption such as "3 comments"."""
    captions = {
        index
        for index, block in enumerate(page.blocks)
        if _BOILERPLATE_CAPTION_PATTERN.fullmatch(block.text)
    }
    containers = {
        page.elements[page.blocks[index].element].parent for index in captions
    }
    return {
        container for container in containers if first_blocks[container] in captions
    }


def _find_reader_comments(page: Page) -> set[int]:
    """Find articles nested in an article with its own paragraphs, the HTML convention for reader comments."""
    parent_articles = [0] * len(page.elements)
    for element in page.elements[1:]:
        parent = page.elements[element.parent]
        parent_articles[element.number] = (
            parent.number if parent.tag == "article" else parent_articles[parent.number]
        )
    nested_articles = {
        element.number
        for element in page.elements
        if element.tag == "article" and parent_articles[element.number]
    }
    if not nested_articles:
        return nested_articles
    nested_mask = page.within(
        element.number in nested_articles for element in page.elements
    )
    paragraph_counts = page.totals(
        len(block.text) >= _MIN_PARAGRAPH_LENGTH and not is_nested
        for block, is_nested in zip(page.blocks, nested_mask)
    )
    return {
        index
        for index in nested_articles
        if paragraph_counts[parent_articles[index]] > 1
    }


def _flag_boilerplate(
    page: Page, role_words: list[set[str]], title_mask: list[bool], captioned: set[int]
) -> list[bool]:
    """Flag blocks inside boilerplate elements. Article wrappers and the article's own header do not count."""
    sizes = page.totals(len(block.text) for block in page.blocks)
    title_counts = page.totals(title_mask)
    comments = _find_reader_comments(page)
    in_article = [False] * len(page.elements)
    flags = []
    for element, words, size, has_title in zip(
        page.elements, role_words, sizes, title_counts
    ):
        is_article = element.tag == "article" or _is_main(element)
        in_article[element.number] = is_article or in_article[element.parent]
        role = element.attributes.get("role")
        signals = (
            words & BOILERPLATE_WORDS
            | {element.tag} & BOILERPLATE_TAGS
            | {role} & BOILERPLATE_ROLES
        )
        is_wrapper = size > sizes[0] / 2 and element.tag not in BOILERPLATE_TAGS - {
            "form"
        }
        is_article_header = signals == {"header"} and (
            in_article[element.number] or bool(words & CONTENT_WORDS - {"main"})
        )
        has_boilerplate_markup = (
            bool(signals)
            and not _is_main(element)
            and not (has_title and (is_wrapper or is_article_header))
        )
        is_captioned = (
            element.number in captioned and size < sizes[0] and not is_article
        )
        flags.append(
            has_boilerplate_markup
            or (is_captioned or element.number in comments)
            and not has_title
        )
    return page.within(flags)


def _find_declared_content(
    page: Page,
    role_words: list[set[str]],
    prose_lengths: list[float],
    title_mask: list[bool],
) -> set[int]:
    """Find containers marked up as main content that hold the title plus other text, or over a third of the prose."""
    prose_totals = page.totals(prose_lengths)
    title_counts = page.totals(title_mask)
    block_counts = page.totals(length > 0 for length in prose_lengths)
    candidates = [
        element
        for element, length, title_count, block_count in zip(
            page.elements, prose_totals, title_counts, block_counts
        )
        if length > prose_totals[0] / 3
        or title_count
        and (block_count > title_count or block_counts[0] == block_count)
    ]
    for predicate in (lambda element: element.tag == "article", _is_main):
        if declared := {element.number for element in candidates if predicate(element)}:
            return declared
    keyword_matches = [
        element.number
        for element in candidates
        if role_words[element.number] & CONTENT_WORDS
    ]
    innermost = max(
        (index for index in keyword_matches if title_counts[index]), default=0
    )
    return {index for index in keyword_matches if index >= innermost}


def _infer_main_content(
    page: Page, prose_lengths: list[float], title_mask: list[bool]
) -> set[int]:
    """Find the innermost container with the title and enough body text or, failing that, with most of the prose."""
    prose_totals = page.totals(prose_lengths)
    title_counts = page.totals(title_mask)
    block_counts = page.totals(1 for _ in prose_lengths)
    paragraph_counts = page.totals(
        length >= _MIN_PARAGRAPH_LENGTH for length in prose_lengths
    )
    candidates = [
        index for index, count in enumerate(block_counts) if 1 < count < block_counts[0]
    ]
    titled = [
        i
        for i in candidates
        if title_counts[i]
        and (paragraph_counts[i] > 2 or prose_totals[i] >= prose_totals[0] / 4)
    ]
    return set(
        (titled or [i for i in candidates if prose_totals[i] > prose_totals[0] / 2])[
            -1:
        ]
    )


def _extract_text_features(block: Block, tag: str) -> tuple[float, ...]:
    length_score = min((block.text.count(" ") + 1).bit_length() / 7, 1.0)
    is_sentence = block.text.rstrip("\"'”’»)").endswith((".", "!", "?", "…", "。"))
    is_notice = (
        len(block.text) <= _MAX_NOTICE_LENGTH
        and _NOTICE_PATTERN.search(block.text.lower()) is not None
    )
    return (
        1.0,
        length_score,
        round(block.link_share, 1),
        float(is_sentence),
        float(tag in HEADING_TAGS),
        float(is_notice),
    )


def extract_block_features(page: Page) -> list[BlockFeatures]:
    """Compute the markup score and text features for each block of a page."""
    tags = [
        page.elements[page.elements[block.element].box].tag for block in page.blocks
    ]
    first_blocks = _find_first_blocks(page)
    heading_mask = [
        tag in HEADING_TAGS and len(block.text) <= _MAX_NOTICE_LENGTH
        for block, tag in zip(page.blocks, tags)
    ]
    headings = {
        element_index: page.blocks[block_index].text
        for element_index, block_index in first_blocks.items()
        if heading_mask[block_index]
    }
    role_words = [
        _extract_role_words(element, headings.get(element.number, ""))
        for element in page.elements
    ]
    boilerplate_mask = _flag_boilerplate(
        page,
        role_words,
        [tag == "h1" for tag in tags],
        _find_captioned_containers(page, first_blocks),
    )
    title_mask = [
        tag == "h1" and not is_boilerplate
        for tag, is_boilerplate in zip(tags, boilerplate_mask)
    ]
    prose_lengths = [
        0 if is_boilerplate else len(block.text) * (1 - block.link_share)
        for block, is_boilerplate in zip(page.blocks, boilerplate_mask)
    ]
    declared = _find_declared_content(page, role_words, prose_lengths, title_mask)
    main_content = declared or _infer_main_content(page, prose_lengths, title_mask)
    weight = DECLARED if declared else GUESSED if main_content else 0.0
    content_mask = page.within(
        element.number in main_content for element in page.elements
    )
    content_has_title = any(
        is_title and in_content
        for is_title, in_content in zip(title_mask, content_mask)
    )

    block_features = []
    for block, tag, is_boilerplate, is_title, in_content in zip(
        page.blocks, tags, boilerplate_mask, title_mask, content_mask
    ):
        markup_score = (
            FURNITURE if is_boilerplate else weight if in_content else -weight
        )
        markup_score += HEADLINE * (
            is_title
            and (in_content or not content_has_title and block.link_share < 0.5)
        )
        markup_score += LINK_LIST * (tag == "li" and block.link_share > 0.9)
        block_features.append(
            BlockFeatures(markup_score, _extract_text_features(block, tag))
        )
    return block_features
