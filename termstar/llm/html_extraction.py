"""Extract the main text of web pages by labelling their blocks with a minimum cut.

A logistic classifier scores each block with its log odds of being content, which become its
capacity from the source or to the sink. Edges connect each block to the next block and to its next
sibling, with higher capacity for blocks that are closer in the element tree. The minimum cut can
therefore keep a short line inside the article and drop a long one in the navigation. Pages are
processed independently, so no shuffle is needed.

An article may span dissimilar containers, so being in the densest element is only one signal. Each
block is also scored on its own container's position and amount of prose (non-link text).
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import pairwise
from operator import mul
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, inline, udf

from termstar.llm.corpus import coalesce_empty
from termstar.llm.html_blocks import Block, Element, split_page
from termstar.llm.min_cut import find_source_side

# Penalty, in log odds, for assigning different labels to adjacent siblings.
SMOOTHNESS = 2.0

# Quantisation step for converting log odds to integer capacities.
_CAPACITY_UNIT = 0.01

_HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_TEXT_TAGS = ("p", "pre", "blockquote", *_HEADINGS)
_ITEM_TAGS = ("li", "dt", "th", "td", "caption", "figcaption")
_FLOW_TAGS = frozenset(
    [*_TEXT_TAGS, *"dd dl figure li ol table tbody tfoot thead tr ul".split()]
)
_SENTENCE_ENDS = tuple('.!?…。！？"”»')

# Short labels that introduce a section of comments, links or adverts.
_SECTION_LABEL = re.compile(
    r"(\d+ |reader )?(comments?|responses|replies|kommentare|commentaires|comentarios|leave a \w+"
    r"|related( articles| posts| stories)?|share( this)?|advertisement|sponsored)( \(\d+\))?:?",
    re.IGNORECASE,
)

# Prose length needed to treat an element containing the headline as more than a site header.
_ARTICLE_CHARS = 200

# Prose beyond this length does not make a container more likely to be part of the article.
_PROSE_SATURATION_CHARS = 1500

# Maximum length for bare text at the start of a container to be treated as an author name or date.
_LABEL_CHARS = 40

# Link density above which a block is treated as a link rather than prose containing a link.
_LINK_SHARE = 0.75

# Features indicating that a container is not part of the article.
_BOILERPLATE_FEATURES = (
    "box_links",
    "box_is_signed",
    "box_is_teaser",
    "among_small_boxes",
)


class Features(NamedTuple):
    """A block's feature vector, or the classifier's weight for each feature."""

    constant: float
    log_length: float
    link_share: float
    bare_link_share: float
    ends_sentence: float
    is_text_tag: float
    in_boilerplate: float
    in_content: float
    in_body: float
    is_link: float
    is_bare_link: float
    is_stray_line: float
    before_headline: float
    by_headline: float
    between_parts: float
    in_frame: float
    in_article: float
    outside_article: float
    log_box_prose: float
    box_is_full: float
    box_share: float
    box_paragraphs: float
    box_links: float
    box_is_signed: float
    box_is_teaser: float
    among_small_boxes: float
    branch_prose: float


# Trained with ``fit_weights`` on the generated pages in tests/llm/pages.py, rounded to one decimal.
WEIGHTS = Features(
    constant=-8.5,
    log_length=0.0,
    link_share=5.9,
    bare_link_share=-6.1,
    ends_sentence=-0.1,
    is_text_tag=-4.0,
    in_boilerplate=-1.6,
    in_content=6.5,
    in_body=7.7,
    is_link=5.1,
    is_bare_link=-6.3,
    is_stray_line=-12.4,
    before_headline=-17.3,
    by_headline=1.9,
    between_parts=8.7,
    in_frame=7.0,
    in_article=8.8,
    outside_article=-3.9,
    log_box_prose=0.0,
    box_is_full=6.3,
    box_share=11.2,
    box_paragraphs=15.9,
    box_links=-29.8,
    box_is_signed=-33.3,
    box_is_teaser=-6.7,
    among_small_boxes=-32.7,
    branch_prose=8.2,
)


def extract_main_text(
    pages: DataFrame, weights: Features = WEIGHTS, smoothness: float = SMOOTHNESS
) -> DataFrame:
    """Add or replace ``text`` with the content blocks of ``html``, in order, joined by blank lines.

    Character references are decoded, and whitespace within a block is collapsed to single spaces.
    Null, empty and all-boilerplate pages yield an empty string. Malformed markup is parsed leniently
    and in full. Rows are processed independently, and other columns pass through unchanged.
    """

    @arrow_udf("string")
    def extract_text_udf(html_batch: pa.Array) -> pa.Array:
        texts = [
            _extract_page_text(html.as_py(), weights, smoothness) for html in html_batch
        ]
        return pa.array(texts, pa.string())

    return pages.withColumn("text", extract_text_udf(coalesce_empty("html")))


def fit_weights(labelled_pages: DataFrame, reg_param: float = 1e-5) -> Features:
    """Train the classifier on all blocks of pages with ``html`` and ground-truth ``text``."""

    @udf("array<struct<features: array<double>, label: double>>", useArrow=True)
    def build_examples_udf(html: str, text: str) -> list[tuple[list[float], float]]:
        elements, blocks = split_page(html)
        content_texts = set(text.split("\n\n"))
        return [
            (list(map(float, row[1:])), float(block.text in content_texts))
            for block, row in zip(
                blocks, _extract_features(elements, blocks), strict=True
            )
        ]

    examples = labelled_pages.select(
        inline(build_examples_udf(coalesce_empty("html"), coalesce_empty("text")))
    )
    training_data = examples.withColumn("features", array_to_vector(col("features")))
    # The features are correlated, so MLlib's default of 100 iterations is not enough to converge.
    model = LogisticRegression(regParam=reg_param, tol=1e-9, maxIter=1000).fit(
        training_data
    )
    return Features(model.intercept, *map(float, model.coefficients))


def _extract_page_text(html: str, weights: Features, smoothness: float) -> str:
    elements, blocks = split_page(html)
    log_odds = (
        sum(map(mul, weights, row)) for row in _extract_features(elements, blocks)
    )
    is_content = find_source_side(
        [round(score / _CAPACITY_UNIT) for score in log_odds],
        (
            (u, v, round(smoothness * proximity / _CAPACITY_UNIT))
            for u, v, proximity in _build_smoothness_edges(elements, blocks)
        ),
    )
    return "\n\n".join(
        block.text for block, keep in zip(blocks, is_content, strict=True) if keep
    )


def _extract_features(elements: list[Element], blocks: list[Block]) -> list[Features]:
    prose_chars = [len(block.text) * (1 - block.link_share) for block in blocks]
    in_content = _propagate_flags(
        elements, [element.is_content for element in elements]
    )
    in_boilerplate = _propagate_flags(
        elements, _flag_boilerplate(elements, blocks, prose_chars)
    )
    content_chars = [
        length * (not in_boilerplate[block.box])
        for block, length in zip(blocks, prose_chars)
    ]
    densest_idx = _find_densest_element(elements, blocks, content_chars, in_content)
    body_range = _find_article_body(elements, blocks, densest_idx)
    context_features = _extract_context_features(
        elements, blocks, content_chars, densest_idx
    )
    rows = []
    for idx, (block, block_context) in enumerate(
        zip(blocks, context_features, strict=True)
    ):
        is_text_tag = elements[block.box].tag in _TEXT_TAGS
        is_link = block.link_share > _LINK_SHARE
        context = {
            "in_content": in_content[block.box],
            "in_body": idx in body_range,
            **block_context,
        }
        # Zero the context features for links and boilerplate, so only min-cut smoothing can keep them.
        if is_link or in_boilerplate[block.box]:
            context = dict.fromkeys(context, 0)
        rows.append(
            Features(
                constant=1,
                log_length=math.log(min(len(block.text), 400)),
                link_share=block.link_share,
                bare_link_share=block.link_share * (not is_text_tag),
                is_link=is_link,
                is_bare_link=is_link and not is_text_tag,
                ends_sentence=block.text.endswith(_SENTENCE_ENDS),
                is_text_tag=is_text_tag,
                in_boilerplate=in_boilerplate[block.box],
                **context,
            )
        )
    return rows


def _extract_context_features(
    elements: list[Element],
    blocks: list[Block],
    prose_chars: list[float],
    densest_idx: int,
) -> Iterator[dict[str, float]]:
    """Yield the position and container features for each block.

    The main paths run from the root to the densest element and to the headline; each subtree off
    those paths is a branch. ``in_frame`` marks blocks under the lowest common ancestor of those two
    elements, unless that ancestor is the whole page.
    """
    if not blocks:
        return
    tags = [elements[block.box].tag for block in blocks]
    containers = _find_containers(elements, blocks)
    members: dict[int, list[int]] = {}
    container_chars = [0.0] * len(elements)
    for idx, container in enumerate(containers):
        members.setdefault(container, []).append(idx)
        container_chars[container] += prose_chars[idx]
    subtree_chars = _sum_subtrees(elements, container_chars)

    in_densest = _flag_subtree(elements, densest_idx)
    densest_blocks = [idx for idx, block in enumerate(blocks) if in_densest[block.box]]
    headline_idx = _find_headline(
        tags, [container_chars[container] for container in containers], densest_blocks
    )
    has_headline = tags[headline_idx] == "h1"
    densest_ancestors = _all_ancestors(elements, densest_idx)
    headline_ancestors = _all_ancestors(elements, blocks[headline_idx].box)
    common_ancestor = max(densest_ancestors & headline_ancestors)
    in_frame = _flag_subtree(
        elements,
        (
            None
            if elements[common_ancestor].tag in ("", "html", "body")
            else common_ancestor
        ),
    )
    articles = [idx for idx in densest_ancestors if elements[idx].tag == "article"]
    in_article = _flag_subtree(elements, max(articles, default=None))

    main_path_nodes = densest_ancestors | headline_ancestors
    branch_chars = list(container_chars)
    for idx, element in enumerate(elements):
        if idx not in main_path_nodes:
            is_branch_root = element.parent in main_path_nodes
            branch_chars[idx] = (
                subtree_chars[idx] if is_branch_root else branch_chars[element.parent]
            )

    # Multiple containers starting with an author name suggest comments; with a link, teasers.
    first_blocks = {
        container: indices[0]
        for container, indices in members.items()
        if len(indices) > 1 and indices[0] > headline_idx
    }
    byline_candidates = (
        container
        for container, idx in first_blocks.items()
        if len(blocks[idx].text) <= _LABEL_CHARS
    )
    with_byline = {
        container
        for container in byline_candidates
        if tags[first_blocks[container]] not in (*_TEXT_TAGS, *_ITEM_TAGS)
    }
    with_leading_link = {
        container
        for container, idx in first_blocks.items()
        if blocks[idx].link_share > _LINK_SHARE
    }

    def compute_container_features(
        container: int, indices: list[int]
    ) -> dict[str, float]:
        num_links = sum(blocks[idx].link_share > _LINK_SHARE for idx in indices)
        num_paragraphs = sum(
            tags[idx] in _TEXT_TAGS and prose_chars[idx] > 0 for idx in indices
        )
        prose_share = container_chars[container] / (subtree_chars[0] or 1)
        branch_score = min(branch_chars[container] / _PROSE_SATURATION_CHARS, 1)
        is_nested = (
            branch_chars[container] > subtree_chars[container]
            and not in_article[container]
        )
        return {
            "log_box_prose": math.log1p(
                min(container_chars[container], _PROSE_SATURATION_CHARS)
                / _ARTICLE_CHARS
            ),
            "box_is_full": container_chars[container] >= _ARTICLE_CHARS,
            "box_share": prose_share,
            "box_paragraphs": num_paragraphs / (num_paragraphs + 1),
            "box_links": (1 - prose_share)
            * num_links
            / (len(indices) + container_chars[container] / _ARTICLE_CHARS),
            "box_is_signed": container in with_byline and len(with_byline) > 1,
            "box_is_teaser": container in with_leading_link
            and len(with_leading_link) > 1,
            "among_small_boxes": (1 - branch_score) * is_nested,
            "branch_prose": branch_score,
        }

    container_features = {
        container: compute_container_features(container, indices)
        for container, indices in members.items()
    }
    section_starts = (
        members[container][0]
        for container, features in container_features.items()
        if features["box_is_full"]
        and not any(features[name] for name in _BOILERPLATE_FEATURES)
    )
    last_section_start = max([densest_blocks[0], *section_starts])
    for idx, block in enumerate(blocks):
        features = container_features[containers[idx]]
        is_fragment = (
            tags[idx] not in (*_TEXT_TAGS, "li") and not features["box_is_full"]
        )
        yield {
            "is_stray_line": is_fragment * (1 - features["box_share"]),
            "before_headline": has_headline and idx < headline_idx,
            "by_headline": idx >= headline_idx
            and containers[idx] == containers[headline_idx],
            "between_parts": headline_idx <= idx < last_section_start,
            "in_frame": in_frame[block.box],
            "in_article": in_article[block.box],
            "outside_article": bool(articles) and not in_article[block.box],
            **features,
        }


def _find_containers(elements: list[Element], blocks: list[Block]) -> list[int]:
    """Return, for each block, the index of the container whose text flow it belongs to.

    Paragraphs, lists, tables and elements with a single bare text block use their parent's container.
    """
    direct_counts = [0] * len(elements)
    for block in blocks:
        direct_counts[block.box] += 1
    subtree_counts = _sum_subtrees(elements, direct_counts)
    containers = list(range(len(elements)))
    for idx, element in enumerate(elements):
        if element.tag in _FLOW_TAGS or direct_counts[idx] == subtree_counts[idx] == 1:
            containers[idx] = containers[element.parent]
    return [containers[block.box] for block in blocks]


def _find_headline(
    tags: list[str], container_chars: list[float], densest_blocks: list[int]
) -> int:
    """Return the index of the article's headline block, searching to the end of ``densest_blocks``.

    Prefer the first ``h1`` whose container has at least ``_ARTICLE_CHARS`` of prose, then the last
    ``h1`` whose container has any, and otherwise the first of ``densest_blocks``.
    """
    candidates = [
        idx
        for idx in range(densest_blocks[-1] + 1)
        if tags[idx] == "h1" and container_chars[idx]
    ]
    preferred = (idx for idx in candidates if container_chars[idx] >= _ARTICLE_CHARS)
    return next(preferred, candidates[-1] if candidates else densest_blocks[0])


def _flag_boilerplate(
    elements: list[Element], blocks: list[Block], prose_chars: list[float]
) -> list[bool]:
    """Flag elements whose markup or leading section label indicates boilerplate.

    Article headers and content wrappers such as ``<div class="has-sidebar">`` are not flagged.
    """
    direct_chars = [0.0] * len(elements)
    for block, length in zip(blocks, prose_chars):
        direct_chars[block.box] += length
    subtree_chars = _sum_subtrees(elements, direct_chars)
    headline_counts = _sum_subtrees(
        elements, [element.tag in ("h1", "main") for element in elements]
    )
    in_article = _propagate_flags(
        elements, [element.tag == "article" for element in elements]
    )
    flags = []
    for idx, element in enumerate(elements):
        is_site_header = element.is_header and not in_article[idx]
        prose_threshold = (max if is_site_header else min)(
            subtree_chars[0] / 2, _ARTICLE_CHARS
        )
        is_wrapper = headline_counts[idx] and subtree_chars[idx] > prose_threshold
        flags.append((element.is_boilerplate or is_site_header) and not is_wrapper)
    for prev_block, block in pairwise(blocks):
        if _SECTION_LABEL.fullmatch(block.text):
            label_element = elements[block.box]
            if (
                label_element.tag in _HEADINGS
                and prev_block.box < label_element.parent
                and not headline_counts[label_element.parent]
            ):
                flags[label_element.parent] = True
            elif label_element.tag not in _HEADINGS and subtree_chars[block.box] <= len(
                block.text
            ):
                flags[block.box] = True
    return flags


def _find_densest_element(
    elements: list[Element],
    blocks: list[Block],
    prose_chars: list[float],
    in_content: list[bool],
) -> int:
    """Return the index of the element with the most prose directly below it.

    Prose near the headline is weighted more heavily.
    """
    has_headline = _sum_subtrees(
        elements, [element.tag == "h1" for element in elements]
    )
    scores = [0.0] * len(elements)
    for block, length in zip(blocks, prose_chars):
        block_element = elements[block.box]
        container = (
            block_element.parent
            if block_element.tag in (*_TEXT_TAGS, "li")
            else block.box
        )
        weighted_length = length * (2 if in_content[block.box] else 1)
        scores[container] += weighted_length * (3 if has_headline[container] else 1)
        scores[elements[container].parent] += weighted_length * (
            0.5 if container != block.box else 0.9
        )
    return max(range(len(elements)), key=scores.__getitem__)


def _find_article_body(
    elements: list[Element], blocks: list[Block], densest_idx: int
) -> range:
    """Return the range of block indices likely to be the article body, or its largest section.

    Use the ``<article>`` enclosing the densest element if there is one. Otherwise use the densest
    element and its siblings with the same tag and class, starting at a nearby headline and
    excluding trailing nested containers.
    """

    def get_sibling_key(element: Element) -> tuple:
        return element.parent, element.tag, element.classes

    articles = [
        idx
        for idx in _nearest_ancestors(elements, densest_idx)
        if elements[idx].tag == "article"
    ]
    body_root = elements[articles[0] if articles else densest_idx]
    include_siblings = not articles and (
        body_root.tag == "section" or bool(body_root.classes)
    )
    is_body_root = [
        element is body_root
        or (include_siblings and get_sibling_key(element) == get_sibling_key(body_root))
        for element in elements
    ]
    in_body = _propagate_flags(elements, is_body_root)
    body_blocks = [idx for idx, block in enumerate(blocks) if in_body[block.box]]
    if not body_blocks or articles:
        return range(min(body_blocks, default=0), max(body_blocks, default=-1) + 1)

    tags = [elements[block.box].tag for block in blocks]
    depth_weights = {
        "li": 1,
        "div": 2 if any(tags[idx] == "p" for idx in body_blocks) else 1,
    }

    def is_shallow(block_idx: int) -> bool:
        ancestors = _nearest_ancestors(elements, blocks[block_idx].box)
        nested_tags = (
            elements[idx].tag
            for idx in ancestors
            if in_body[idx] and not is_body_root[idx]
        )
        return sum(depth_weights.get(tag, 0) for tag in nested_tags) < 2

    search_range = range(
        max(body_blocks[0] - 4, 0), min(body_blocks[0] + 8, body_blocks[-1] + 1)
    )
    start = max(
        (idx for idx in search_range if tags[idx] == "h1"), default=body_blocks[0]
    )
    start = min([start, *(idx for idx in body_blocks if tags[idx] == "p")])
    return range(
        start, next(filter(is_shallow, reversed(body_blocks)), body_blocks[-1]) + 1
    )


def _build_smoothness_edges(
    elements: list[Element], blocks: list[Block]
) -> Iterator[tuple[int, int, float]]:
    """Yield weighted edges between adjacent blocks and between siblings separated by other blocks."""
    ancestor_paths = [_nearest_ancestors(elements, block.box) for block in blocks]
    for idx, (path, next_path) in enumerate(pairwise(ancestor_paths)):
        distances = (
            hops + next_path.index(ancestor)
            for hops, ancestor in enumerate(path)
            if ancestor in next_path
        )
        yield idx, idx + 1, 0.5 ** max(next(distances, 2 * len(path)) - 2, 0)
    last_child: dict[int, int] = {}
    for idx, (_, parent, *_) in enumerate(ancestor_paths):
        if last_child.get(parent, idx) < idx - 1:
            yield last_child[parent], idx, 0.5
        last_child[parent] = idx


def _nearest_ancestors(elements: list[Element], idx: int) -> list[int]:
    """Return the indices of an element and its three nearest ancestors. The root is its own parent."""
    ancestors = [idx]
    for _ in range(3):
        ancestors.append(elements[ancestors[-1]].parent)
    return ancestors


def _all_ancestors(elements: list[Element], idx: int) -> set[int]:
    """Return the indices of an element and all its ancestors."""
    ancestors = {idx}
    while idx:
        idx = elements[idx].parent
        ancestors.add(idx)
    return ancestors


def _flag_subtree(elements: list[Element], root_idx: int | None) -> list[bool]:
    return _propagate_flags(elements, [idx == root_idx for idx in range(len(elements))])


def _propagate_flags(elements: list[Element], flags: list[bool]) -> list[bool]:
    """Return whether each element or any of its block-level ancestors is flagged."""
    propagated = list(flags)
    for idx, element in enumerate(elements):
        propagated[idx] = propagated[idx] or propagated[element.parent]
    return propagated


def _sum_subtrees(elements: list[Element], values: list[float]) -> list[float]:
    """Return the sum of each element's value and the values of all its descendants."""
    totals = list(values)
    for idx in range(len(elements) - 1, 0, -1):
        totals[elements[idx].parent] += totals[idx]
    return totals
