"""Features from element attributes: cues from a short keyword list, and learned weights for hashed tokens."""

import re
import zlib
from typing import NamedTuple

import numpy as np

from ratewise.llm.kernels.arrays import offsets_to_parent_indices
from ratewise.llm.kernels.optimise import minimise, sigmoid

ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
TOKEN_PATTERN = re.compile(r"[A-Z]?[^\W\d_A-Z]+|[A-Z]+(?![a-z])")
GENERATED_NAME_PATTERN = re.compile(
    r"(?<![a-z\d])[a-z]*\d+(?!x\d)[a-z][a-z\d]*", re.IGNORECASE
)
HIDDEN_ATTRIBUTE_PATTERNS = {
    "hidden": re.compile(""),
    "aria-hidden": re.compile("true"),
    "style": re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE),
}

# Sources are kept separate: a class describes an element's purpose or style, whereas an id often names its topic.
NAME_SOURCES = ("class", "id", "role")
ATTRIBUTE_TO_SOURCE = {"class": 0, "id": 1, "role": 2, "aria-label": 2, "itemprop": 2}
CLASS_SOURCE_INDEX = NAME_SOURCES.index("class")
RELEVANT_ATTRIBUTE_PATTERN = re.compile(
    rf"(?<![\w-])(?:{'|'.join([*ATTRIBUTE_TO_SOURCE, *HIDDEN_ATTRIBUTE_PATTERNS])})\b",
    re.IGNORECASE,
)

# Tokens of class names, ids and roles, grouped by cue category.
CUE_TOKENS = {
    "content": "article blog body content entry main post prose story text",
    "placement": "bottom brand foot ft hd head links more rail side tabs top",
    "navigation": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination toolbar",
    "header": "banner hdr header logo masthead topbar",
    "footer": "colophon contentinfo copyright footer ftr imprint legal",
    "sidebar": "aside complementary popular recommended related sidebar tags teaser trending widget",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice notification overlay paywall popup",
    "advert": "ad ads adsbygoogle adv advert advertisement advertising promo promotion sponsor sponsored",
    "comments": "comment comments discussion disqus feedback replies reply respond responses",
    "action": "form login newsletter search share sharing signup social subscribe",
    "hidden": "hidden",
}
CUES = list(CUE_TOKENS)
TOKEN_TO_CUE = {
    token: 1 << CUES.index(cue)
    for cue, tokens in CUE_TOKENS.items()
    for token in tokens.split()
}
CONTENT_CUE = 1 << CUES.index("content")
NON_BOILERPLATE_CUES = CONTENT_CUE | 1 << CUES.index("placement")

# Keys are hashed into one group per source, plus one for tokens that co-occur with a boilerplate cue in a name.
KEY_GROUPS = len(NAME_SOURCES) + 1
KEYS_PER_GROUP = 1 << 18
N_LEARNED_FEATURES = 3 * KEY_GROUPS + 1


class NameFeatures(NamedTuple):
    """Per-source ``cues`` bitmasks, hashed ``keys`` of all names, and names with a boilerplate cue (``suspects``)."""

    cues: tuple[int, ...] = (0,) * len(NAME_SOURCES)
    keys: tuple[int, ...] = ()
    suspects: tuple[frozenset[str], ...] = ()
    is_hidden: bool = False


def tokens_of(text: str) -> list[str]:
    """Split a name or line into lowercase tokens, dropping auto-generated alphanumeric identifiers."""
    return [
        token.lower()
        for token in TOKEN_PATTERN.findall(GENERATED_NAME_PATTERN.sub(" ", text))
    ]


def naming_of(attributes: str, is_inline: bool) -> NameFeatures:
    """Parse attributes, hashing each full name, its tokens, and its prefix, which may be a modifier (``has-sidebar``)."""

    def hash_term(group: int, term: str) -> int:
        return (
            group * KEYS_PER_GROUP
            + zlib.crc32(term.encode(), is_inline) % KEYS_PER_GROUP
        )

    cues = [0] * len(NAME_SOURCES)
    keys = set()
    boilerplate_names = []
    is_hidden = False
    for attribute, value in ATTRIBUTE_PATTERN.findall(attributes):
        attribute = attribute.lower()
        if (source := ATTRIBUTE_TO_SOURCE.get(attribute)) is None:
            is_hidden |= attribute in HIDDEN_ATTRIBUTE_PATTERNS and bool(
                HIDDEN_ATTRIBUTE_PATTERNS[attribute].search(value)
            )
            continue
        for tokens in filter(None, map(tokens_of, value.split())):
            terms = (
                *tokens,
                "=" + "-".join(tokens),
                *(f"{token}-" for token in tokens[:-1][:1]),
            )
            cue_mask = sum({TOKEN_TO_CUE.get(token, 0) for token in tokens})
            cues[source] |= cue_mask
            keys.update(hash_term(source, term) for term in terms)
            if cue_mask > NON_BOILERPLATE_CUES:
                boilerplate_names.append(frozenset(tokens))
                keys.update(
                    hash_term(len(NAME_SOURCES), token)
                    for token in tokens
                    if TOKEN_TO_CUE.get(token, 0) <= NON_BOILERPLATE_CUES
                )
    return NameFeatures(
        tuple(cues), tuple(sorted(keys)), tuple(boilerplate_names), is_hidden
    )


def fit_key_weights(
    keys: np.ndarray, offsets: np.ndarray, labels: np.ndarray, train_mask: np.ndarray
) -> np.ndarray:
    """Fit each key's contribution to the log odds of keeping a node, by L2 logistic regression on ``train_mask`` nodes."""
    node_idx = offsets_to_parent_indices(offsets)
    # Drop keys that occur only once or twice, since the model could only memorise them.
    usable = train_mask[node_idx] & (np.bincount(keys, train_mask[node_idx])[keys] > 2)
    (unique_keys, key_idx), (unique_nodes, node_idx) = (
        np.unique(column[usable], return_inverse=True) for column in (keys, node_idx)
    )

    def objective(coef: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = np.bincount(node_idx, coef[key_idx])
        loss = (
            np.logaddexp(0, log_odds).sum()
            - log_odds @ labels[unique_nodes]
            + coef @ coef / 2
        )
        return (
            loss,
            np.bincount(key_idx, (sigmoid(log_odds) - labels[unique_nodes])[node_idx])
            + coef,
        )

    weights = np.zeros(KEY_GROUPS * KEYS_PER_GROUP, np.float32)
    weights[unique_keys] = minimise(objective, np.zeros(len(unique_keys)), steps=40)
    return weights


def learned_features(
    weights: np.ndarray, keys: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the sum, minimum and maximum key weight per node and group, plus each node's sum over all groups."""
    indices = offsets_to_parent_indices(offsets), keys // KEYS_PER_GROUP
    totals, minima, maxima = np.zeros((3, len(offsets) - 1, KEY_GROUPS))
    for ufunc, out in ((np.add, totals), (np.minimum, minima), (np.maximum, maxima)):
        ufunc.at(out, indices, weights[keys])
    return np.column_stack([totals, minima, maxima, totals.sum(axis=1)]).astype(
        np.float32
    )
