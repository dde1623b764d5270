"""DOM-based page layout heuristics. The results are classifier features, not final labels."""

import re
from collections import Counter, defaultdict
from collections.abc import Callable
from itertools import islice
from typing import NamedTuple

from plaintscope.llm.html_blocks import Block, Element, Page

# Tags and class, id or role tokens that usually indicate boilerplate.
_BOILERPLATE_TAGS = {"nav", "aside", "header", "footer", "form", "menu", "dialog"}
_BOILERPLATE_WORDS = set(
    """nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs pagination pager toolbar
    header masthead topbar banner footer foot contentinfo copyright legal disclaimer
    sidebar side aside rail widget complementary related recommended trending popular teaser
    ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo
    cookie cookies consent gdpr notice alert popup modal overlay dialog paywall
    newsletter subscribe signup login search share sharing social tags byline
    comment comments reply replies respond responses disqus""".split()
)
# Suffixes often appended to these tokens, as in "commentlist".
_NAME_SUFFIXES = [
    "",
    *"area bar block box container links list section slot unit wrap wrapper".split(),
]
BOILERPLATE_NAMES = {
    word + suffix for word in _BOILERPLATE_WORDS for suffix in _NAME_SUFFIXES
}
_ALWAYS_BOILERPLATE = set(
    "nav aside footer widget comment comments replies related".split()
)
# Tokens that usually indicate article content.
_CONTENT_NAMES = {"article", "content", "entry", "main", "post", "story"}
# Headings that mark the end of the article.
_CLOSING_HEADING = re.compile(
    r"""[\d\W]*(?: (?:reader\s)?comments? | replies | leave\sa\s(?:comment|reply)
    | related(?:\s(?:articles|posts|stories))?
    | kommentare | commentaires | comentarios )[\d\W]*""",
    re.IGNORECASE | re.VERBOSE,
)
# Matches a comment's author line, relative timestamp or reply link.
_COMMENT_BYLINE = re.compile(
    r"\d \w+ ago\W*$|\b(?:says|wrote):$|^reply$", re.IGNORECASE
)
_MAX_BYLINE_CHARS = 80
_ROOT_TAGS = {"", "html", "body"}
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Text elements. All other elements are treated as containers.
TEXT_TAGS = _HEADING_TAGS | set(
    "p pre blockquote li ul ol dl dt dd figure figcaption address".split()
)


class Layout(NamedTuple):
    """A page's elements, grouped by layout role.

    ``furniture`` holds the boilerplate elements. ``insets`` are small callout boxes between the
    main region's paragraphs.
    """

    headlines: set[Element]
    marked_content: set[Element]
    furniture: set[Element]
    main_region: set[Element]
    insets: set[Element]


def analyze_layout(page: Page) -> Layout:
    """Find the page's headlines, boilerplate, and the region with the most remaining text."""
    headlines = _find_headlines(page)
    content = _find_descendants(page, set(filter(_has_content_marker, page.elements)))
    boilerplate = _find_boilerplate(page, headlines, content)
    return Layout(
        headlines,
        content,
        boilerplate,
        *_find_main_region(page, headlines, boilerplate),
    )


def element_signature(element: Element | None) -> tuple:
    """Return the (tag, classes) key shared by elements rendered from the same template fragment."""
    return (element.tag, element.classes) if element else ()


def _has_content_marker(element: Element) -> bool:
    has_content_name = (
        element.tag not in ("html", "body") and element.names & _CONTENT_NAMES
    )
    return element.tag in ("article", "main") or bool(has_content_name)


def _find_descendants(page: Page, roots: set[Element]) -> set[Element]:
    descendants = set(roots)
    for element in page.elements:
        if element.parent in descendants:
            descendants.add(element)
    return descendants


def _find_ancestors(page: Page, elements: set[Element]) -> set[Element]:
    ancestors = set(elements)
    for element in reversed(page.elements):
        if element in ancestors:
            ancestors.add(element.parent)
    return ancestors


def _non_link_length(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


def _non_link_length_by_element(page: Page) -> Counter:
    totals = Counter()
    for block in page.blocks:
        totals[block.element] += _non_link_length(block) * (block.element.tag != "h1")
    for element in reversed(page.elements[1:]):
        totals[element.parent] += totals[element]
    return totals


def _find_headlines(page: Page) -> set[Element]:
    """Return the headings that match most of the page title, falling back to every ``h1``."""
    headings = [block for block in page.blocks if block.element.tag in ("h1", "h2")]
    title_matches = {
        block.element
        for block in headings
        if block.text in page.title and 2 * len(block.text) > len(page.title)
    }
    return title_matches or {
        block.element for block in headings if block.element.tag == "h1"
    }


def _find_nearest_ancestors(
    page: Page, predicate: Callable[[Element], bool]
) -> dict[Element, Element | None]:
    """Map each element to its nearest ancestor (including itself) that satisfies ``predicate``."""
    nearest = {}
    for element in page.elements:
        nearest[element] = (
            element if predicate(element) else nearest.get(element.parent)
        )
    return nearest


def _boilerplate_markers(element: Element) -> frozenset[str]:
    return (element.names & BOILERPLATE_NAMES) | ({element.tag} & _BOILERPLATE_TAGS)


def _find_boilerplate(
    page: Page, headlines: set[Element], content: set[Element]
) -> set[Element]:
    """Find boilerplate elements (menus, ads, comments, etc.) based on markup and headings.

    Boilerplate markers are ignored for article wrappers, article sections named after their
    heading, blockquote attributions, and headings inside an article's header.
    """
    exempt = _find_content_wrappers(page, headlines) | (
        _find_heading_anchors(page) & content
    )
    paragraph_parents = {el.parent for el in page.elements if el.tag == "p"}
    closing_headings = {
        block.element
        for block in page.blocks
        if block.element.tag in _HEADING_TAGS and _CLOSING_HEADING.fullmatch(block.text)
    }
    headers = set()
    boilerplate = _find_unmarked_comments(page) - _find_ancestors(page, headlines)
    ended_parents = set()
    for element in page.elements[1:]:
        parent = element.parent
        markers = _boilerplate_markers(element)
        if element in closing_headings and element not in headlines:
            ended_parents.add(parent)
        elif element in exempt or (
            markers == {"footer"} and parent.tag == "blockquote"
        ):
            continue
        in_article = parent in content or (
            parent in paragraph_parents and parent.tag not in _ROOT_TAGS
        )
        if markers == {"header"} and in_article:
            headers.add(element)
        elif markers or parent in ended_parents:
            boilerplate.add(element)
    header_boilerplate = {
        el for el in _find_descendants(page, headers) if el.tag not in _HEADING_TAGS
    }
    return _find_descendants(page, boilerplate) | header_boilerplate


def _find_content_wrappers(page: Page, headlines: set[Element]) -> set[Element]:
    """Find elements that contain a headline and over a quarter of the page's non-link text.

    If there is no headline, the first element marked as content is used instead. Root and ``main``
    elements are always included.
    """
    boilerplate = _find_descendants(
        page,
        {el for el in page.elements if _boilerplate_markers(el) & _ALWAYS_BOILERPLATE},
    )
    marked_content = (
        el
        for el in page.elements
        if _has_content_marker(el) and not _boilerplate_markers(el)
    )
    seeds = headlines or set(
        islice((el for el in marked_content if el not in boilerplate), 1)
    )
    roots = {el for el in page.elements if el.tag in _ROOT_TAGS or el.tag == "main"}
    ancestors = _find_ancestors(page, seeds | roots) - {None}
    # A header normally contains the headline, but only wraps the article if it was left unclosed.
    article_ancestors = _find_ancestors(
        page, {el for el in ancestors if el.tag in ("article", "main")}
    )
    text_lengths = _non_link_length_by_element(page)
    candidates = (
        el for el in ancestors if 4 * text_lengths[el] > text_lengths[page.elements[0]]
    )
    return roots | {
        el for el in candidates if el.tag != "header" or el in article_ancestors
    }


def _find_heading_anchors(page: Page) -> set[Element]:
    """Find headings and sections whose id is a slug of the heading text, e.g. "side-effects"."""
    anchors = set()
    for block in page.blocks:
        if block.element.tag in _HEADING_TAGS:
            words = set(re.findall("[a-z]+", block.text.lower()))
            for element in (block.element, block.element.parent):
                is_heading_or_section = (
                    element.tag in _HEADING_TAGS or element.tag == "section"
                )
                if (
                    is_heading_or_section
                    and not element.classes
                    and element.names == words
                ):
                    anchors.add(element)
    content_anchors = {
        element for element in anchors if element.names - BOILERPLATE_NAMES
    }
    return {
        element
        for element in content_anchors
        if not element.names & _ALWAYS_BOILERPLATE
    }


def _find_unmarked_comments(page: Page) -> set[Element]:
    """Find user comments that have no identifying class, id or role.

    Matches articles nested in another article after its body text starts, and sibling containers
    that share a signature and start or end with a byline.
    """
    articles = _find_nearest_ancestors(page, lambda el: el.tag == "article")
    containers = _find_nearest_ancestors(
        page, lambda el: el.tag == "li" or el.tag not in TEXT_TAGS
    )
    started_articles = set()
    nested_articles = set()
    texts_by_container = defaultdict(list)
    for block in page.blocks:
        if article := articles[block.element]:
            if articles[article.parent] in started_articles:
                nested_articles.add(article)
            elif block.element.tag == "p" and block.element.parent.tag != "header":
                started_articles.add(article)
        texts_by_container[containers[block.element]].append(block.text)
    with_byline = {
        container
        for container, lines in texts_by_container.items()
        for line in (lines[0], lines[-1])
        if len(line) <= _MAX_BYLINE_CHARS and _COMMENT_BYLINE.search(line)
    }
    signature_counts = Counter((el.parent, element_signature(el)) for el in with_byline)
    return nested_articles | {
        el
        for el in with_byline
        if signature_counts[el.parent, element_signature(el)] > 1
    }


def _find_main_region(
    page: Page, headlines: set[Element], boilerplate: set[Element]
) -> tuple[set[Element], set[Element]]:
    """Return the elements of the main content region and of its insets.

    The region is the container with the highest text score, expanded to its enclosing article.
    """
    page = page._replace(
        blocks=[block for block in page.blocks if block.element not in boilerplate]
    )
    containers = _find_nearest_ancestors(page, lambda el: el.tag not in TEXT_TAGS)
    articles = _find_nearest_ancestors(page, lambda el: el.tag == "article")
    block_counts = Counter(containers[block.element] for block in page.blocks)
    signature_counts = Counter(
        (container.parent, element_signature(container)) for container in block_counts
    )

    scores, with_headline, teasers = Counter(), set(), set()
    for block in page.blocks:
        container = containers[block.element]
        if (
            block_counts[container] == 1
            and signature_counts[container.parent, element_signature(container)] > 1
        ):
            # Treat repeated single-block containers as paragraphs of their parent.
            container = container.parent
        scores[container] += _non_link_length(block)
        if block.link_share >= 0.5:
            teasers.add(articles[container])
        elif block.element in headlines:
            with_headline.add(articles[container] or container)

    content_articles = set(articles.values()) - boilerplate - {None}
    candidates = (el for el in scores if el in with_headline or _has_content_marker(el))
    if (
        len(content_articles) == 1
        and not content_articles & teasers
        and all(map(articles.get, candidates))
    ):
        # Prefer the page's only article element, regardless of its text length.
        scores = Counter(
            {
                container: score
                for container, score in scores.items()
                if articles[container]
            }
        )
    if not scores:
        return set(), set()

    def weighted_score(container: Element) -> float:
        is_marked_content = articles[container] is not None or _has_content_marker(
            container
        )
        has_headline = (articles[container] or container) in with_headline
        return (
            scores[container]
            * (3 if is_marked_content else 1)
            * (5 if has_headline else 1)
        )

    best = max(scores, key=weighted_score)
    roots = (
        {articles[best]}
        if articles[best]
        else _expand_to_siblings(page, best, best.parent in with_headline)
    )
    return _find_descendants(page, roots), _find_descendants(
        page, _find_insets(page, best)
    )


def _expand_to_siblings(
    page: Page, container: Element, parent_has_headline: bool
) -> set[Element]:
    """Return ``container`` and any siblings that belong to the same article."""
    first_child_tags = {
        element.parent: element.tag for element in reversed(page.elements)
    }
    has_intro = parent_has_headline and _has_content_marker(container.parent)
    selected = set()
    for sibling in (el for el in page.elements if el.parent is container.parent):
        same_heading_level = (
            first_child_tags.get(container) in _HEADING_TAGS
            and first_child_tags.get(sibling) == first_child_tags[container]
        )
        can_repeat = (
            container.classes
            or container.tag == "section"
            or (parent_has_headline and same_heading_level)
        )
        is_continuation = sibling is container or (
            can_repeat and element_signature(sibling) == element_signature(container)
        )
        is_intro = (
            has_intro
            and selected
            and container not in selected
            and first_child_tags.get(sibling) == "p"
        )
        if (
            is_continuation
            or is_intro
            or (parent_has_headline and sibling.tag in TEXT_TAGS)
        ):
            selected.add(sibling)
    return selected


def _find_insets(page: Page, container: Element) -> set[Element]:
    text_lengths = _non_link_length_by_element(page)
    child_divs = (
        el for el in page.elements if el.parent is container and el.tag == "div"
    )
    insets = {
        div
        for div in child_divs
        if (div.classes or container.tag in _ROOT_TAGS) and not _has_content_marker(div)
    }
    return (
        insets
        if 3 * sum(text_lengths[div] for div in insets) <= text_lengths[container]
        else set()
    )
