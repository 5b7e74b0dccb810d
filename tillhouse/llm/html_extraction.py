"""Main-text extraction from HTML, using a conditional random field (CRF) to label leaf blocks as article or not."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size, xxhash64

from tillhouse.llm.arrays import RaggedArray
from tillhouse.llm.corpus import null_to_empty
from tillhouse.llm.crf import SequenceBatch, Crf
from tillhouse.llm.html_blocks import Block, Element, parse_leaf_blocks
from tillhouse.llm.tasks import Columns, map_batches, iter_rows

# Tag names and class/id/role keywords that commonly identify page regions. The model learns the weight of each
# region; these lists only let it generalize to keywords that did not appear in the training pages.
_REGION_KEYWORDS = {
    "comments": "comment comments commentlist disqus discussion reply replies respond responses reviews feedback",
    "advert": "ad ads adv advert adverts advertisement advertising adsbygoogle sponsor sponsored promo promotion",
    "notice": "cookie cookies consent gdpr notice alert popup modal dialog overlay paywall disclaimer",
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs pagination pager toolbar toc",
    "sidebar": "aside sidebar side rail widget widgets complementary related recommended popular trending teaser",
    "sharing": "share sharing social tags byline meta",
    "control": "button label select option legend fieldset search login signup subscribe newsletter",
    "form": "form",
    "footer": "footer foot bottom contentinfo copyright legal colophon",
    "header": "header head masthead topbar top banner logo brand",
    "article": "article main content post entry story prose text",
}
_REGION_BY_KEYWORD = {
    keyword: region
    for region, keywords in _REGION_KEYWORDS.items()
    for keyword in keywords.split()
}
_STRUCTURAL_TAGS = frozenset(
    "article aside blockquote dl figure footer form header main nav ol pre section table ul".split()
)

_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S*)""",
    re.IGNORECASE,
)
# Modifier classes such as "has-sidebar" describe a region's topic or surroundings, not its type.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<![\w-])(?:category|tag|has|with|no)-[\w-]+")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_PATTERN = re.compile(
    r"""\shidden(?![\w"'-])|aria-hidden=.?true|display\s*:\s*none|visibility\s*:\s*hidden"""
)

# Transitions between consecutive blocks: same container (0), same region but new container (1), new region (2).
_NUM_TRANSITION_TYPES = 3
_PAGE_FEATURES_TYPE = pa.list_(pa.list_(pa.string()))


class _AncestorContext(NamedTuple):
    """The features accumulated from an element and its ancestors, and the innermost region among them."""

    features: frozenset[str] = frozenset()
    region: str = "none"


@dataclass(frozen=True)
class Extractor:
    """A trained CRF and its feature vocabulary. Index 0 is reserved for features not seen in training."""

    names: pa.Array
    field: Crf

    def extract(self, pages: DataFrame) -> DataFrame:
        """Return ``page_id``, ``url`` and ``text`` per row, where ``text`` is the space-joined article blocks in order.

        The text is empty if the page is null, empty or has no article. Does not shuffle.
        """

        def extract_batch(batch: pa.RecordBatch) -> Columns:
            blocks, features, transitions = zip(
                *map(extract_page_features, batch["html"].to_pylist())
            )
            sequences = _build_sequence_batch(
                self.names,
                pa.array(features, _PAGE_FEATURES_TYPE),
                pa.array(transitions, pa.list_(pa.int8())),
            )
            labels = sequences.steps.with_values(self.field.viterbi(sequences))
            texts = [
                " ".join(text for text, is_main in zip(*page) if is_main)
                for page in zip(blocks, labels)
            ]
            return batch["page_id"], batch["url"], texts

        input_df = pages.select(
            col("page_id").cast("long"),
            col("url").cast("string"),
            null_to_empty("html"),
        )
        return map_batches(
            input_df, extract_batch, "page_id long, url string, text string"
        )


def fit_extractor(
    labelled_pages: DataFrame, max_pages: int = 1000, max_blocks: int = 2000
) -> Extractor:
    """Train an extractor on ``html`` and ``main_text``, which is empty or null for pages without main text.

    The CRF is fitted on a hash-based sample of up to ``max_pages`` distinct pages with at most ``max_blocks`` blocks
    each. If the sample is empty, the extractor extracts nothing.
    """

    def featurize_batch(batch: pa.RecordBatch) -> Columns:
        parsed_pages = [
            (extract_page_features(html), main_text)
            for html, main_text in iter_rows([batch.select([0, 1])])
        ]
        examples = [
            (features, transitions, label_blocks(texts, main_text))
            for (texts, features, transitions), main_text in parsed_pages
        ]
        return batch["lot"], *zip(*examples)

    pages = labelled_pages.select(
        null_to_empty("html"), null_to_empty("main_text")
    ).withColumn("lot", xxhash64("html", "main_text"))
    schema = (
        "lot long, features array<array<string>>, steps array<byte>, labels array<byte>"
    )
    examples_df = map_batches(pages, featurize_batch, schema).filter(
        size("labels") <= max_blocks
    )
    sample = (
        examples_df.dropDuplicates(["lot"]).orderBy("lot").limit(max_pages).toArrow()
    )

    features, transitions, labels = (
        sample[name].combine_chunks() for name in ("features", "steps", "labels")
    )
    vocabulary = pa.concat_arrays(
        [pa.array([""]), features.flatten().flatten().unique().cast(pa.string())]
    )
    sequences = _build_sequence_batch(vocabulary, features, transitions)
    return Extractor(
        vocabulary,
        Crf.fit(
            sequences,
            labels.flatten().to_numpy(),
            len(vocabulary),
            _NUM_TRANSITION_TYPES,
        ),
    )


def label_blocks(texts: list[str], main_text: str) -> list[int]:
    """Label main-text blocks 1 and the rest 0. Matches longest first, so menu entries cannot match a paragraph's words."""
    unmatched_text = f" {' '.join(main_text.split())} "
    labels = [0] * len(texts)
    for index in sorted(range(len(texts)), key=lambda i: -len(texts[i])):
        before, found, after = unmatched_text.partition(f" {texts[index]} ")
        if found:
            unmatched_text, labels[index] = f"{before} \n {after}", 1
    return labels


def extract_page_features(html: str) -> tuple[list[str], list[list[str]], list[int]]:
    """Return the text, feature names and incoming transition type of each leaf block."""
    blocks, elements = parse_leaf_blocks(html)
    contexts = _build_ancestor_contexts(blocks, elements)
    containers = [_find_container(block.element) for block in blocks]
    prose_lengths: Counter[Element] = Counter()
    for block, container in zip(blocks, containers):
        if contexts[block.element].region in ("article", "none"):
            prose_lengths[container] += max(0, len(block.text) - block.linked)
    max_prose_length = max([1, *prose_lengths.values()])
    has_article = any(
        "in:article" in contexts[block.element].features for block in blocks
    )

    features = []
    transitions = []
    previous = (None, None)
    for block, container in zip(blocks, containers):
        text = block.text
        context = contexts[block.element]
        features.append(
            [
                *context.features,
                f"region:{context.region}:{has_article}",
                f"tag:{block.element.tag}",
                f"tag:{block.element.tag}:{context.region}:{'in:article' in context.features}",
                f"length:{min(len(text).bit_length(), 10)}",
                f"links:{min(4, -(-4 * block.linked // len(text)))}",
                f"prose:{4 * prose_lengths[container] // max_prose_length}",
                f"sentence:{text[-1] in '.!?:。'}",
                f"sign:{'©' in text}",
            ]
        )
        transitions.append(
            2 if context.region != previous[1] else int(container is not previous[0])
        )
        previous = container, context.region
    return [block.text for block in blocks], features, transitions


def _build_ancestor_contexts(
    blocks: Iterable[Block], elements: list[Element]
) -> dict[Element, _AncestorContext]:
    """Map each element to its context. Wrappers around nearly the whole page never start a region, whatever their name."""
    block_counts = Counter(block.element for block in blocks)
    for element in reversed(elements[1:]):
        block_counts[element.parent] += block_counts[element]
    wrapper_threshold = max(8, 0.9 * block_counts[elements[0]])
    contexts = {elements[0]: _AncestorContext()}
    for element in elements[1:]:
        is_wrapper = (
            block_counts[element] >= wrapper_threshold
            and element.tag in ("div", "form")
            or element.tag in ("html", "body")
        )
        parent_context = contexts[element.parent]
        contexts[element] = (
            parent_context
            if is_wrapper
            else _child_context(parent_context, element.tag, element.attributes)
        )
    return contexts


@lru_cache(maxsize=4096)
def _child_context(
    parent: _AncestorContext, tag: str, attributes: str
) -> _AncestorContext:
    tokens = [
        tag,
        *_NAME_TOKEN_PATTERN.findall(
            _MODIFIER_CLASS_PATTERN.sub(
                "", " ".join(_NAME_ATTRIBUTE_PATTERN.findall(attributes))
            )
        ),
    ]
    matched_regions = {_REGION_BY_KEYWORD.get(token.lower()) for token in tokens}
    region = (
        "hidden"
        if _HIDDEN_PATTERN.search(attributes)
        else next((name for name in _REGION_KEYWORDS if name in matched_regions), None)
    )
    features = {f"under:{tag}"} if tag in _STRUCTURAL_TAGS else set()
    return _AncestorContext(
        parent.features | features | ({f"in:{region}"} if region else set()),
        region or parent.region,
    )


def _find_container(element: Element) -> Element:
    """Return the nearest container, which groups the element with its sibling paragraphs, at most four levels up."""
    for _ in range(4):
        if element.tag in (
            "document",
            "body",
            "div",
            "section",
            "article",
            "main",
            "aside",
            "td",
        ):
            break
        element = element.parent
    return element


def _build_sequence_batch(
    vocabulary: pa.Array, features: pa.Array, transitions: pa.Array
) -> SequenceBatch:
    block_features = features.flatten()
    feature_ids = (
        pc.index_in(block_features.flatten(), vocabulary).fill_null(0).to_numpy()
    )
    return SequenceBatch(
        RaggedArray.of_sizes(feature_ids, block_features.value_lengths().to_numpy()),
        RaggedArray.from_arrow(transitions),
    )
