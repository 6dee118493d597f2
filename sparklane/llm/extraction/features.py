"""Per-block features for the main text classifier: DOM path bits, hashed word frequencies and numeric features."""

from collections.abc import Sequence
from functools import lru_cache
from itertools import chain
from math import log1p
from zlib import crc32

import numpy as np

from sparklane.llm.extraction.blocks import BLOCK_TAGS, Page

# Tags and class name tokens commonly used to identify the sections of a page.
CONTENT_NAMES = "article main content post entry story text body prose".split()
BOILERPLATE_NAMES = {
    "menu": "nav menu navbar navigation breadcrumb breadcrumbs crumbs pagination pager toolbar links".split(),
    "header": "header masthead topbar banner logo brand hdr".split(),
    "footer": "footer address foot ftr copyright legal colophon contentinfo imprint".split(),
    "sidebar": "aside sidebar side rail widget related recommended popular trending teaser complementary".split(),
    "notice": "dialog notice cookie cookies consent gdpr alert modal popup overlay disclaimer paywall".split(),
    "advert": "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo promotion".split(),
    "form": "form newsletter subscribe subscription signup login search contact".split(),
    "sharing": "share sharing social tags byline meta".split(),
    "comments": "comments comment replies reply responses respond discussion disqus feedback".split(),
}

NAME_HASH_BUCKETS = 32
WORD_HASH_BUCKETS = 64

# A path bitmask has one bit per tag and per name hash bucket, followed by these content and boilerplate flags.
_CONTENT, _BOILERPLATE = (
    1 << len(BLOCK_TAGS) + NAME_HASH_BUCKETS + bit for bit in range(2)
)
_PATH_BITS = len(BLOCK_TAGS) + NAME_HASH_BUCKETS + 2
_NUMERIC_FEATURE_COUNT = 15
FEATURE_DIM = 2 * _PATH_BITS + WORD_HASH_BUCKETS + _NUMERIC_FEATURE_COUNT

_ALL_BOILERPLATE_NAMES = frozenset(chain(*BOILERPLATE_NAMES.values()))

# A name with one of these tokens, such as "has-sidebar", describes what an element contains rather than its role.
_MODIFIER_NAMES = frozenset("has with without no".split())


def build_block_features(pages: Sequence[Page]) -> np.ndarray:
    """Return a feature matrix with one row per block and `FEATURE_DIM` columns."""
    paths = b"".join(
        path.to_bytes(_PATH_BITS // 4 + 1, "little")
        for page in pages
        for path in _encode_dom_paths(page)
    )
    packed_paths = np.frombuffer(paths, np.uint8).reshape(-1, _PATH_BITS // 4 + 1)
    path_bits = np.unpackbits(
        packed_paths, axis=1, count=2 * _PATH_BITS, bitorder="little"
    )

    words = [
        block.text.encode().lower().split() for page in pages for block in page.blocks
    ]
    word_counts = np.fromiter(map(len, words), np.int64)
    buckets = np.fromiter(map(crc32, chain(*words)), np.int64) % WORD_HASH_BUCKETS
    flat_indices = (
        np.repeat(np.arange(len(words)) * WORD_HASH_BUCKETS, word_counts) + buckets
    )
    term_freqs = (
        np.bincount(flat_indices, minlength=len(words) * WORD_HASH_BUCKETS).reshape(
            -1, WORD_HASH_BUCKETS
        )
        / word_counts[:, None]
    )

    numeric_features = np.array(
        [row for page in pages for row in _compute_numeric_features(page)]
    ).reshape(-1, _NUMERIC_FEATURE_COUNT)
    return np.hstack([path_bits, term_freqs, numeric_features], dtype=np.float32)


def infer_weak_labels(page: Page) -> np.ndarray:
    """Infer each block's label from the markup: 1 for main text, 0 for boilerplate and NaN if ambiguous."""

    def infer_label(path: int, tag: str) -> float:
        if not path & _BOILERPLATE:
            return (
                1.0
                if path & _CONTENT
                and path >> BLOCK_TAGS.index("article") & 1
                and tag == "p"
                else np.nan
            )
        return (
            0.0
            if path >> _PATH_BITS & _BOILERPLATE
            and not (path & _CONTENT and tag == "h1")
            else np.nan
        )

    return np.array(
        [
            infer_label(path, block.element.tag)
            for path, block in zip(_encode_dom_paths(page), page.blocks)
        ],
        np.float32,
    )


def _encode_dom_paths(page: Page) -> list[int]:
    """Return a bitmask per block: its full DOM path, followed by its own element with the nearest flag on that path."""
    path_masks, local_masks = [0], [0]
    for element in page.elements[1:]:
        mask = _encode_element(element.tag, element.names)
        parent = element.parent.number
        path_masks.append(path_masks[parent] | mask)
        local_masks.append(
            mask
            if mask >= _CONTENT
            else mask | local_masks[parent] & (_CONTENT | _BOILERPLATE)
        )
    return [
        path_masks[block.element.number]
        | local_masks[block.element.number] << _PATH_BITS
        for block in page.blocks
    ]


@lru_cache(4096)
def _encode_element(tag: str, names: tuple[str, ...]) -> int:
    if tag in ("html", "body"):
        return 0
    mask = 1 << BLOCK_TAGS.index(tag)
    for name in names:
        mask |= 1 << len(BLOCK_TAGS) + crc32(name.encode()) % NAME_HASH_BUCKETS
    tokens = {tag, *names} if _MODIFIER_NAMES.isdisjoint(names) else {tag}
    if not tokens.isdisjoint(_ALL_BOILERPLATE_NAMES):
        return mask | _BOILERPLATE
    return mask if tokens.isdisjoint(CONTENT_NAMES) else mask | _CONTENT


def _compute_numeric_features(page: Page) -> list[tuple[float, ...]]:
    """Compute each block's length, link density, surrounding share of the page's text and position in the DOM."""
    n_elements = len(page.elements)
    parents = [0, *(element.parent.number for element in page.elements[1:])]
    non_link_len = [0] * n_elements
    link_len = [0] * n_elements
    child_text_len = [0] * n_elements
    first_block = [len(page.blocks)] * n_elements
    for block_idx, block in enumerate(page.blocks):
        node = block.element.number
        non_link_len[node] += len(block.text) - block.link_chars
        link_len[node] += block.link_chars
        child_text_len[node if first_block[node] < block_idx else parents[node]] += (
            len(block.text) - block.link_chars
        )
        first_block[node] = min(first_block[node], block_idx)
    for node_idx in range(n_elements - 1, 0, -1):
        parent = parents[node_idx]
        non_link_len[parent] += non_link_len[node_idx]
        link_len[parent] += link_len[node_idx]
        first_block[parent] = min(first_block[parent], first_block[node_idx])

    top_candidate = child_text_len.index(max(child_text_len))
    h1_parents = {
        parents[block.element.number]
        for block in page.blocks
        if block.element.tag == "h1"
    }
    depth = [0] * n_elements
    levels_opened = [0] * n_elements
    in_top_candidate = [top_candidate == 0] * n_elements
    for node_idx, parent in list(enumerate(parents))[1:]:
        depth[node_idx] = depth[parent] + 1
        levels_opened[node_idx] = 1 + (
            levels_opened[parent] if first_block[parent] == first_block[node_idx] else 0
        )
        in_top_candidate[node_idx] = (
            in_top_candidate[parent] or node_idx == top_candidate
        )

    rows = []
    prev_node = 0
    total = max(non_link_len[0], 1)
    for block_idx, (text, element, link_chars) in enumerate(page.blocks):
        node = element.number
        parent = parents[node]
        steps_down = levels_opened[node] if first_block[node] == block_idx else 0
        steps_up = depth[prev_node] + steps_down - depth[node]
        text_features = (
            log1p(min(len(text), 1000)) / 3 - 1,
            link_chars / len(text),
            text[-1] in ".!?",
            text[0] == "©",
        )
        text_ratios = (
            non_link_len[node] / total,
            child_text_len[parent] / total,
            non_link_len[parent] / total,
            non_link_len[parents[parent]] / total,
        )
        container_features = (
            link_len[parent] / (non_link_len[parent] + link_len[parent]),
            in_top_candidate[node],
            top_candidate in (node, parent),
        )
        position_features = (
            parent in h1_parents,
            min(steps_up, 4) / 2,
            min(steps_down, 4) / 2,
            block_idx / len(page.blocks),
        )
        rows.append(
            text_features + text_ratios + container_features + position_features
        )
        prev_node = node
    return rows
