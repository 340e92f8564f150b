"""Extract the main text of web pages by scoring the element tree.

Boilerplate identified by its tag, ARIA role or entire class name or id is removed first. Each
remaining paragraph is scored by length and comma count, and its score is propagated to ancestor
containers, decaying at each level. Container scores are then penalised by link density. The
top-scoring container is kept, along with any siblings that continue its content. Pages are
processed independently, so no shuffle is needed.

A name that only partially matches a boilerplate keyword, such as "side-effects", down-weights the
element. Within the article, such an element is kept if it scores like the surrounding paragraphs.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rivalgauge.llm.html_tree import HEADINGS, Block, Element, parse_page
from rivalgauge.llm.texts import map_texts

# Tags, ARIA roles and class/id keywords, grouped by the type of content they usually indicate.
_CONTAINER_TAGS = frozenset("article body center div form main section td".split())
_PROSE_TAGS = HEADINGS | frozenset(
    "blockquote dl figure header hgroup ol p pre table ul".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_COMMENT_WORDS = frozenset(
    """comentario comentarios comment commentaire commentaires commentlist comments discussion
    disqus kommentar kommentare replies reply respond""".split()
)
_ADVERT_WORDS = frozenset(
    """ad adbox ads adsbygoogle adsense adslot adunit advert advertisement advertising adverts
    anzeige promo publicidad publicite sponsored werbung""".split()
)
_AD_OR_POPUP_WORDS = _ADVERT_WORDS | frozenset("consent cookie gdpr popup".split())
_SITE_LAYOUT_WORDS = frozenset(
    """alert aside banner branding breadcrumb breadcrumbs byline cookies copyright foot footer
    header logo masthead menu modal nav navbar navigation newsletter notice pager pagination
    recommended related share sharing side sidebar signup social sponsor subscribe toolbar topbar
    widget""".split()
)
_SITE_TITLES = ({"site", "title"}, {"site", "name"}, {"sitetitle"}, {"sitename"})
_BOILERPLATE_WORDS = _COMMENT_WORDS | _AD_OR_POPUP_WORDS | _SITE_LAYOUT_WORDS
# Some keywords are weak signals even as a full match; others are strong even as a partial match.
_AMBIGUOUS_WORDS = frozenset({"discussion", "widget"})
_PAGE_PARTS = ("banner", "footer", "menu", "nav", "sidebar")
_STRONG_BOILERPLATE_WORDS = (
    _COMMENT_WORDS.union(_ADVERT_WORDS, _PAGE_PARTS) - _AMBIGUOUS_WORDS
)
# Boilerplate signals that can also appear on a wrapper around the whole page.
_LAYOUT_SIGNALS = frozenset("form label menu nav side sidebar".split())
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())
# A class name such as "has-sidebar" or "tag-social" says nothing about the element itself.
_STATE_WORDS = frozenset(
    "category closed disabled enabled has no open tag with without".split()
)
# Headings and labels that introduce comments, related links and ads.
_THREAD_HEADING = re.compile(
    r"(\d+ |reader )?(comments|comentarios|commentaires|kommentare)( \(\d+\))?"
    r"|(\d+|reader) (comment|replies)|leave a (comment|reply)",
    re.IGNORECASE,
)
_APPENDIX_HEADING = re.compile(
    rf"{_THREAD_HEADING.pattern}|(\d+|reader) responses|(comment|replies|responses) \(\d+\)"
    r"|related (articles|posts|stories)",
    re.IGNORECASE,
)
_ADVERT_LABEL = re.compile(
    r"(advertisement|sponsored|anzeige|publicidad|publicité)($| ?[:|–—] | - )",
    re.IGNORECASE,
)
_DATE = re.compile(r"\d+[-./:]\d+|(\w+ (\d+,? )?)?\b(19|20)\d\d\b|(\w+ ){0,2}\bago\b")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Splits compound names that have no delimiter, such as "rightsidebar".
_COMPOUND_SUFFIX = re.compile(
    f"(?=(?:comments|content|{'|'.join(_PAGE_PARTS)})(?![a-z]))"
)

_MIN_PARAGRAPH_LENGTH = 25
_FULL_LINE_LENGTH = 80
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_ARTICLE_SCORE = 25
_HINT_SCORE = 10
_HEADLINE_FACTOR = 4
_SIBLING_SCORE_RATIO = 0.2
# Weights for weak and strong penalties, and the number of average paragraphs that overrides each.
_SLIGHT, _GRAVE = 0.7, 0.2
_PARAGRAPHS_NEEDED = {_SLIGHT: 0.5, _GRAVE: 1.5}
_MAX_LINK_DENSITY = 0.5
# Within the article, elements above these link densities are treated as link lists.
_LINK_DENSITY_LIMITS = dict.fromkeys(("div", "ol", "section", "ul"), _MAX_LINK_DENSITY)
_LINK_DENSITY_LIMITS["table"] = 0.9


@lru_cache(maxsize=1024)
def _split_name(name: str) -> frozenset[str]:
    return frozenset(
        map(str.lower, _NAME_WORD.findall(_COMPOUND_SUFFIX.sub("-", name)))
    )


def _names(element: Element) -> list[frozenset[str]]:
    """The words of each of an element's class names, of its id, and of labels for machines.

    A label is free text, so it counts only if all its words name furniture.
    """
    if not element.attributes:
        return []
    get_attr = element.attributes.get
    names = f"{get_attr('class') or ''} {get_attr('id') or ''}".split()
    names += ["ad" for key in element.attributes if key in ("data-ad", "data-ad-slot")]
    labels = filter(None, map(get_attr, ("aria-label", "itemprop", "itemtype")))
    labels = (_split_name(label.rpartition("/")[2]) for label in labels)
    return [
        *(name for name in map(_split_name, names) if not name & _STATE_WORDS),
        *(label for label in labels if label <= _BOILERPLATE_WORDS),
    ]


def _has_name_keyword(element: Element, keywords: frozenset[str]) -> bool:
    return any(name & keywords for name in _names(element))


def _is_ad_or_popup(inline: Element) -> bool:
    return any(
        name <= _AD_OR_POPUP_WORDS or name & _ADVERT_WORDS
        for name in _names(inline)
        if name
    )


def _has_content_name(element: Element) -> bool:
    return any(name <= _CONTENT_WORDS for name in _names(element) if name)


def _is_content_element(element: Element) -> bool:
    return element.tag == "article" or _has_content_name(element)


def _get_boilerplate_names(
    element: Element, blocks: Sequence[Block]
) -> list[frozenset[str]]:
    """Return names containing boilerplate keywords, except anchors that repeat the heading."""
    names = [name for name in _names(element) if name & _BOILERPLATE_WORDS]
    if not (names and element.size):
        return names
    first = blocks[element.start]
    if first.owner.tag == "th" and element.tag in ("th", "thead", "tr"):
        return [name for name in names if "header" not in name]
    if (
        first.owner.tag in HEADINGS
        and (title_words := _split_name(first.text)) - _BOILERPLATE_WORDS
    ):
        if 2 * len(
            title_words & (_STRONG_BOILERPLATE_WORDS | _AD_OR_POPUP_WORDS)
        ) < len(title_words):
            return [name for name in names if name != title_words]
    return names


def _weight(element: Element, blocks: Sequence[Block]) -> float:
    """Return the score multiplier for an element's content, based only on its own names."""
    words = set().union(*_get_boilerplate_names(element, blocks))
    # A plain header that survives boilerplate removal is the article's own, so do not penalise it.
    if words - _CONTENT_WORDS <= {"header"}:
        return 1
    return (
        _GRAVE
        if words & _STRONG_BOILERPLATE_WORDS and not _has_content_name(element)
        else _SLIGHT
    )


def _get_boilerplate_signals(element: Element, blocks: Sequence[Block]) -> set[str]:
    """Return boilerplate signals from an element's tag, role, full name matches and first block."""
    roles = (element.attributes.get("role") or "").lower().split()
    signals = {element.tag} & _BOILERPLATE_TAGS | set(roles) & _BOILERPLATE_ROLES
    signals |= {"masthead" for name in _names(element) if name in _SITE_TITLES}
    for name in _get_boilerplate_names(element, blocks):
        if name <= _BOILERPLATE_WORDS or name - _CONTENT_WORDS == {"header"}:
            signals |= name - _AMBIGUOUS_WORDS - _CONTENT_WORDS
    if element.size:
        first = blocks[element.start]
        if _APPENDIX_HEADING.fullmatch(first.text):
            signals |= {element.tag} & {"div", "section"}
        elif _ADVERT_LABEL.match(first.text) and first.owner.tag != "h1":
            # Flag only small elements: a larger one may be content that just starts with an ad.
            if element.tag in ("div", "p", "section") and element.size <= 3:
                signals.add("label")
    return signals


def _is_sentence(block: Block) -> bool:
    length = len(block.text) - block.link_length
    return length > _FULL_LINE_LENGTH or (
        length >= _MIN_PARAGRAPH_LENGTH and block.text[-1] in ".!?。"
    )


def _is_comment_heading(heading: str, headline: str) -> bool:
    """Return whether a heading introduces comments, including the form "3 replies to <headline>"."""
    is_reply_count = heading[0].isdigit() and heading.rstrip("\"'”’»").endswith(
        headline, 2
    )
    return bool(_THREAD_HEADING.fullmatch(heading) or (headline and is_reply_count))


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element is not None:
        yield element
        element = element.parent


def _points(text: str) -> float:
    if len(text) < _MIN_PARAGRAPH_LENGTH:
        return len(text) / 100
    return 1 + sum(map(text.count, ",，、،")) + min(len(text) / 100, 3)


class _BlockTotals:
    """Prefix sums of a per-block metric. Index by element to get the total over its blocks."""

    def __init__(self, values: Iterator[int]) -> None:
        self._before = [0, *accumulate(values)]

    def __getitem__(self, element: Element) -> int:
        return self._before[element.end] - self._before[element.start]


def _find_comment_entries(
    elements: Sequence[Element], blocks: Sequence[Block]
) -> set[Element]:
    """Find likely comments: siblings that fill their parent and start with a link or dated byline."""

    def has_byline(element: Element) -> bool:
        if element.tag not in ("article", "div", "li") or not 1 < element.size < 9:
            return False
        first = blocks[element.start]
        if len(first.text) >= 60 or first.owner.tag in HEADINGS:
            return False
        author, n_dates = _DATE.subn("", first.text)
        return bool(first.link_length or (n_dates and any(map(str.isalpha, author))))

    entries_by_parent = defaultdict(list)
    for element in filter(has_byline, elements):
        entries_by_parent[element.parent].append(element)
    return {
        entry
        for parent, entries in entries_by_parent.items()
        if len(entries) > 1 and parent.size <= 2 + sum(entry.size for entry in entries)
        for entry in entries
    }


def _find_nested_articles(
    elements: Sequence[Element], blocks: Sequence[Block]
) -> set[Element]:
    """Find articles nested after another's headline and prose, the HTML convention for comments."""
    headline_counts = _BlockTotals(block.owner.tag == "h1" for block in blocks)
    prose_counts = _BlockTotals(
        block.owner.tag == "p" and len(block.text) > _FULL_LINE_LENGTH
        for block in blocks
    )
    nested, outer, has_own_content = set(), None, {}
    for article in (element for element in elements if element.tag == "article"):
        if outer is None or article.start >= outer.end or headline_counts[article]:
            outer = article
            continue
        preceding = replace(outer, end=article.start)
        if has_own_content.setdefault(
            outer, headline_counts[preceding] and prose_counts[preceding]
        ):
            nested.add(article)
    return nested


def _find_boilerplate(
    elements: Sequence[Element], blocks: Sequence[Block]
) -> set[Element]:
    """Return the elements that are not part of the article.

    If no content remains, a form or layout element may be wrapping it, so retry with layout signals
    ignored on those wrappers.
    """
    boilerplate = _find_flagged_elements(elements, blocks, wrappers=set())
    content_elements = [
        element for element in elements if element.size and _is_content_element(element)
    ]
    paragraphs = (block for block in blocks if block.owner.tag not in HEADINGS)
    if not boilerplate.issuperset(content_elements) or any(
        block.owner not in boilerplate
        and len(block.text) - block.link_length >= _MIN_PARAGRAPH_LENGTH
        for block in paragraphs
    ):
        return boilerplate
    ancestors = _iter_self_and_ancestors(
        max(content_elements, key=lambda element: element.size, default=None)
    )
    return _find_flagged_elements(
        elements,
        blocks,
        {element for element in ancestors if element.tag in _CONTAINER_TAGS},
    )


def _find_flagged_elements(
    elements: Sequence[Element], blocks: Sequence[Block], wrappers: set[Element]
) -> set[Element]:
    """Find elements with boilerplate signals or under a comment heading, and their descendants.

    Wrappers around the page's content are exempt, as are an article's own headings and lead.
    """
    prose_lengths = _BlockTotals(
        len(block.text) - block.link_length for block in blocks
    )
    headline_counts = _BlockTotals(block.owner.tag == "h1" for block in blocks)
    lead_counts = _BlockTotals(
        block.owner.tag in HEADINGS or _is_sentence(block) for block in blocks
    )
    headline = next(
        (block.text for block in reversed(blocks) if block.owner.tag == "h1"), ""
    )
    main = next((element for element in elements if element.tag == "main"), None)
    exempt = set(_iter_self_and_ancestors(main))
    boilerplate = set()
    in_article = set()
    in_article_header = set()
    comments = _find_comment_entries(elements, blocks)
    nested_articles = _find_nested_articles(elements, blocks)
    thread_levels: dict[Element, str] = {}
    for element in elements[1:]:
        tag = element.tag
        parent = element.parent
        signals = _get_boilerplate_signals(element, blocks)
        if element in wrappers:
            signals -= _LAYOUT_SIGNALS
        is_subheading = (
            tag in HEADINGS and element.size and not headline_counts[element]
        )
        if is_subheading and _is_comment_heading(blocks[element.start].text, headline):
            thread_levels.setdefault(parent, tag)
        elif is_subheading and tag <= thread_levels.get(parent, ""):
            del thread_levels[parent]
        in_thread = parent in thread_levels and not headline_counts[element]
        if element in nested_articles or (
            in_thread and not _is_content_element(element)
        ):
            signals.add("comment")
        if element in comments and not (
            headline_counts[element] or _has_name_keyword(element, _CONTENT_WORDS)
        ):
            signals |= set() if parent.tag == "article" else {"comment"}
        if tag in ("article", "main") or parent in in_article:
            in_article.add(element)
        wraps_content = (
            headline_counts[element]
            and 2 * prose_lengths[element] > prose_lengths[elements[0]]
        )
        if element in exempt or (
            wraps_content and tag in _CONTAINER_TAGS and not signals & {"header"}
        ):
            signals = set()
        is_header = signals == {"header"} and parent not in boilerplate
        is_article_header = is_header and (
            parent in in_article or _has_name_keyword(element, _CONTENT_WORDS)
        )
        if is_article_header or (parent in in_article_header and not signals):
            (in_article_header if lead_counts[element] else boilerplate).add(element)
        elif signals or parent in boilerplate:
            boilerplate.add(element)
    return boilerplate


class _ScoredPage:
    """A parsed page with its boilerplate removed and its containers scored."""

    def __init__(self, html: str) -> None:
        elements, self._blocks = parse_page(html, _is_ad_or_popup)
        boilerplate = _find_boilerplate(elements, self._blocks)
        self._elements = [element for element in elements if element not in boilerplate]
        self._adverts = {
            (element.parent, element.start, element.end)
            for element in elements
            if _has_name_keyword(element, _ADVERT_WORDS)
        }
        block_flags = [
            (block, block.owner not in boilerplate) for block in self._blocks
        ]
        self._count = _BlockTotals(is_content for _, is_content in block_flags)
        self._length = _BlockTotals(
            is_content * len(block.text) for block, is_content in block_flags
        )
        self._links = _BlockTotals(
            is_content * block.link_length for block, is_content in block_flags
        )
        self._headlines = _BlockTotals(
            is_content and block.owner.tag == "h1" for block, is_content in block_flags
        )
        self._inner_points = _BlockTotals(
            is_content and _points(block.text) for block, is_content in block_flags
        )
        self._points = Counter()
        self._own_points = Counter()
        self._own_weight = {
            element: _weight(element, self._blocks) for element in self._elements
        }
        self._weight: dict[Element | None, float] = {None: 1}
        self._container: dict[Element | None, Element | None] = {None: None}
        for element in self._elements:
            parent_container = self._container[element.parent]
            self._container[element] = (
                element if self._is_container(element) else parent_container
            )
            if (
                self._headlines[element]
                and 2 * self._length[element] > self._length[elements[0]]
            ):
                self._own_weight[element] = 1
            self._weight[element] = min(
                self._weight[element.parent], self._own_weight[element]
            )
        self._headed: set[Element] = set()
        for block, is_content in block_flags:
            if is_content:
                self._pass_up(block)

    def main_text(self) -> str:
        """Return the text of the best container and its selected siblings, excluding link lists."""
        candidates = [
            element
            for element in self._points
            if self._weight[element] > _GRAVE or _is_content_element(element)
        ]
        if not candidates:
            return ""
        best = self._widened(max(candidates, key=self._score))
        selected = {best}
        selected_end = best.end
        rejected = self._unconvincing(best)
        for element in self._elements:
            if element in rejected:
                continue
            if element.parent in selected:
                if self._link_density(element) <= _LINK_DENSITY_LIMITS.get(
                    element.tag, 1
                ):
                    selected.add(element)
            elif element.parent is best.parent and self._continues(
                element, best, selected_end
            ):
                selected.add(element)
                selected_end = max(selected_end, element.end)
        blocks = (
            block
            for block in self._blocks
            if block.owner in selected and not block.is_menu
        )
        return " ".join(block.text for block in blocks)

    def _is_container(self, element: Element) -> bool:
        """Return whether an element is a container. A single block needs a content hint to qualify."""
        if element.parent is None:
            return True
        return element.tag in _CONTAINER_TAGS and (
            self._count[element] > 1 or self._bonus(element) > 0
        )

    def _pass_up(self, block: Block) -> None:
        score = _points(block.text)
        container = self._container[block.owner]
        weight = self._weight[block.owner]
        self._own_points[container.start, container.end] += score * weight
        if block.owner.tag == "h1":
            self._headed.add(container)
        for ancestor_weight in _ANCESTOR_WEIGHTS:
            if container is None:
                break
            # Scores do not propagate beyond a strongly penalised element.
            if weight > _GRAVE or self._weight[container] == _GRAVE:
                self._points[container] += ancestor_weight * score * weight
            container = self._container[container.parent]

    def _bonus(self, element: Element) -> int:
        if self._is_teaser(element):
            return 0
        if (
            element.tag == "article"
            or element.attributes.get("itemprop") == "articleBody"
        ):
            return _ARTICLE_SCORE
        is_main = "main" in (element.tag, element.attributes.get("role"))
        return _HINT_SCORE * (is_main or _has_name_keyword(element, _CONTENT_WORDS))

    def _is_teaser(self, element: Element) -> bool:
        """Return whether an element is a fully linked subheading followed by at most two blocks."""
        if not 0 < element.size <= 3:
            return False
        first = self._blocks[element.start]
        return first.owner.tag in HEADINGS - {"h1"} and first.link_length == len(
            first.text
        )

    def _link_density(self, element: Element) -> float:
        return self._links[element] / max(self._length[element], 1)

    def _score(self, element: Element) -> float:
        base_score = self._points[element] * (
            _HEADLINE_FACTOR if element in self._headed else 1
        )
        score = (base_score + self._bonus(element)) * (1 - self._link_density(element))
        # Scale strongly penalised scores below 1, so any other container with a full paragraph wins.
        return score if self._weight[element] > _GRAVE else score / (score + 1)

    def _unconvincing(self, best: Element) -> set[Element]:
        """Return the penalised elements to exclude from `best`, based on score and link density.

        An element is kept if elements penalised for the same keywords make up most of the article,
        or if it scores high enough relative to the article's average paragraph. A strongly
        penalised element must also lie between other paragraphs.
        """
        paragraph_scores = {
            index: _points(block.text)
            for index, block in enumerate(
                self._blocks[best.start : best.end], best.start
            )
            if self._weight.get(block.owner, 0) >= min(self._weight[best], _SLIGHT)
            if block.owner.tag not in HEADINGS
            and len(block.text) >= _MIN_PARAGRAPH_LENGTH
        }
        total = sum(paragraph_scores.values())
        first = min(paragraph_scores, default=0)
        last = max(paragraph_scores, default=0)
        # Aggregate paragraph scores by the keywords their elements were penalised for.
        keywords = {None: None}
        score_by_keywords = Counter()
        for element in self._elements:
            names = self._own_weight[element] < 1 and _get_boilerplate_names(
                element, self._blocks
            )
            keywords[element] = (
                _BOILERPLATE_WORDS & set().union(*names)
                if names
                else keywords[element.parent]
            )
        for index, score in paragraph_scores.items():
            score_by_keywords[keywords[self._blocks[index].owner]] += score

        def should_keep(element: Element) -> bool:
            weight = self._own_weight[element]
            if not paragraph_scores:
                return weight > _GRAVE or 2 * self._length[element] > self._length[best]
            is_heading = element.tag in HEADINGS or (
                self._headlines[element] and self._bonus(best)
            )
            if weight > _GRAVE and (
                is_heading or 2 * score_by_keywords[keywords[element]] > total
            ):
                return True
            score = self._inner_points[element] * (1 - self._link_density(element))
            is_valid_position = weight > _GRAVE or first < element.start <= last
            return is_valid_position and score >= _PARAGRAPHS_NEEDED[
                weight
            ] * total / len(paragraph_scores)

        penalised = (
            element for element in self._elements if self._own_weight[element] < 1
        )
        return {
            element
            for element in penalised
            if element is not best and not should_keep(element)
        }

    def _widened(self, best: Element) -> Element:
        """Expand `best` to its enclosing article, outermost section or outermost same-text wrapper."""
        for element in _iter_self_and_ancestors(best):
            if element.tag == "article":
                return element
            is_outer_section = (
                element is best.parent and element.tag == best.tag == "section"
            )
            is_wrapper = self._length[element] == self._length[best]
            if is_wrapper or (is_outer_section and not self._headlines[best]):
                span = element.start, element.end
                self._own_points[span] = self._own_points[best.start, best.end]
                best = element
        return best

    def _continues(self, sibling: Element, best: Element, selected_end: int) -> bool:
        """Return whether a sibling continues `best` as its headline, more prose or a similar section.

        `selected_end` is the exclusive end index of the blocks selected so far.
        """
        if self._link_density(sibling) > _MAX_LINK_DENSITY / 2:
            return False
        if self._weight[sibling] < self._weight[best] and sibling.tag not in (
            "section",
            *_PROSE_TAGS,
        ):
            return False
        if (
            self._headlines[sibling]
            and not self._headlines[best]
            and sibling.start < best.start
        ):
            return True
        tag_and_class = best.tag, best.attributes.get("class")
        has_same_markup = (
            sibling.tag,
            sibling.attributes.get("class"),
        ) == tag_and_class
        if best.tag == "article" and not has_same_markup:
            return False
        if sibling.tag in _PROSE_TAGS:
            return (
                not self._headlines[best] or self._length[sibling] > _FULL_LINE_LENGTH
            )
        if (
            has_same_markup
            and best.tag != "article"
            and (tag_and_class[1] or best.tag == "section")
        ):
            return True
        follows_ad = (
            best.tag != "article"
            and (best.parent, selected_end, sibling.start) in self._adverts
        )
        if has_same_markup and follows_ad and self._length[sibling] > _FULL_LINE_LENGTH:
            return True
        min_score = max(
            _HINT_SCORE, _SIBLING_SCORE_RATIO * self._own_points[best.start, best.end]
        )
        return self._own_points[sibling.start, sibling.end] >= min_score


def main_text(html: str) -> str:
    """Return the main text of one page, with whitespace normalised to single spaces."""
    return _ScoredPage(html).main_text()


def extract_main_text(
    pages: DataFrame,
    html_column: str = "html",
    keep: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Return the `keep` columns, each page's main `text` and its code point count as `n_chars`.

    Character references are decoded. Null, empty and boilerplate-only pages yield an empty string.
    Pages are parsed in full regardless of length or nesting depth, and ties go to the container
    that was scored first. Each input row produces one output row, including duplicates, and all
    other columns are dropped.
    """

    def extract_batch(batch: pa.Array) -> Sequence[pa.Array]:
        texts = pa.array([main_text(html) for html in batch.to_pylist()], pa.string())
        return texts, pc.utf8_length(texts).cast(pa.int64())

    html_df = pages.select(*keep, col(html_column).alias("_html"))
    return map_texts(html_df, extract_batch, "text string, n_chars bigint")
