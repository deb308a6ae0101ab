"""Extract the main text of web pages by classifying DOM nodes with gradient-boosted trees.

The model predicts the log-odds that a node contains main text, given that its parent does. Features
cover the node's tags, subtree text density, depth, ancestors and siblings, plus learned weights for
the hashed tokens in its class, id and role. Names are therefore only one signal, which structural
features can outweigh. Nodes are then decoded jointly, so that every kept node has a kept parent and
a kept descendant with text. Extraction runs within each input partition and needs no shuffle.
"""

import json
from collections.abc import Iterable
from dataclasses import asdict, dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.errors import CaseloadError
from caseload.llm import boosting
from caseload.llm.batches import slices
from caseload.llm.boosting import Forest
from caseload.llm.columns import text_or_empty
from caseload.llm.html_features import CandidateNodes, NameWeights, features
from caseload.llm.html_layouts import generate_synthetic_pages
from caseload.llm.html_nodes import NODE_FLAGS, Nodes, parse_pages
from caseload.sources.files import Location

# Limits memory use: three bytes of markup can produce a node with about 400 bytes of features.
_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class ExtractionModel:
    """Learned name token weights and the gradient-boosted tree ensemble."""

    names: NameWeights
    forest: Forest


def save(spark: SparkSession, model: ExtractionModel, path: str) -> None:
    """Write the model to a JSON file so that later jobs can reuse it without retraining."""
    Location(spark, path).write_text(
        "", json.dumps(asdict(model), default=np.ndarray.tolist)
    )


def load(spark: SparkSession, path: str) -> ExtractionModel:
    """Load a model written by `save`."""
    payload = json.loads(Location(spark, path).read_text())
    params = {
        name: {k: np.array(v) for k, v in fields.items()}
        for name, fields in payload.items()
    }
    return ExtractionModel(NameWeights(**params["names"]), Forest(**params["forest"]))


def fit(examples: Iterable[tuple[str, str]]) -> ExtractionModel:
    """Fit a model on (HTML, main text) pairs, where each line of the text is a content block."""
    examples = list(examples)
    candidates = examples and CandidateNodes(parse_pages(html for html, _ in examples))
    if not candidates or not len(candidates.places):
        raise CaseloadError(
            "an extractor needs at least one labelled page with text to learn from"
        )
    nodes = candidates.nodes
    is_content = (
        nodes.subtree_sums(
            _label_content_leaves(candidates, [text for _, text in examples])
        )
        > 0
    )
    is_eligible = is_content[nodes.parent] | (nodes.depth == 0)
    weights = NameWeights.fit(candidates, is_eligible, is_content)
    train_mask = is_eligible[candidates.places]
    samples = features(candidates, weights)[train_mask]
    labels = is_content[candidates.places][train_mask]
    return ExtractionModel(weights, boosting.fit(samples, labels))


def _label_content_leaves(candidates: CandidateNodes, texts: list[str]) -> np.ndarray:
    """Flag the leaves of blocks that match a main text line, in full or minus an inline element."""
    nodes = candidates.nodes
    lines_by_page = [set(text.split("\n")) for text in texts]
    is_content = np.zeros(len(nodes.text), bool)
    leaves = np.flatnonzero(candidates.own_chars)
    for block in np.split(leaves, np.flatnonzero(np.diff(nodes.block[leaves])) + 1):
        page_lines = lines_by_page[candidates.page[block[0]]]
        if len(block) == 1:
            is_content[block] = nodes.text[block[0]] in page_lines
            continue
        inline_nodes = [
            node
            for node in set(nodes.parent[block])
            if nodes.marks[node] & NODE_FLAGS["inline"]
        ]
        for subset in (
            block,
            *(block[(block < n) | (block >= nodes.end[n])] for n in inline_nodes),
        ):
            if nodes.joined(subset) in page_lines:
                is_content[subset] = True
                break
    return is_content


def train(labelled_df: DataFrame, most_pages: int = 1000) -> ExtractionModel:
    """Fit a model on up to `most_pages` rows of `html` and `text`, sampled by hash."""
    examples = labelled_df.select(
        text_or_empty("html").alias("html"), text_or_empty("text")
    )
    return fit(examples.orderBy(F.xxhash64("html")).take(most_pages))


@cache
def default_model(pages: int = 3000) -> ExtractionModel:
    """Return a model fitted on synthetic pages, for crawls without labelled data."""
    return fit(generate_synthetic_pages(pages))


def decode(nodes: Nodes, logits: np.ndarray) -> np.ndarray:
    """Return a mask of nodes to keep: the consistent selection with the highest total log-odds.

    A bottom-up pass computes the maximum gain of each subtree given that its root is kept, which
    requires keeping at least one child. A top-down pass then keeps each kept node's children with
    a positive gain, falling back to its best child.
    """
    parents = nodes.parent.tolist()
    gains = logits.tolist()
    best_child = [-1] * len(gains)
    for node in reversed(range(len(gains))):
        if not nodes.text[node]:
            gains[node] += (
                min(gains[best_child[node]], 0) if best_child[node] >= 0 else -np.inf
            )
        if (parent := parents[node]) != node:
            gains[parent] += max(gains[node], 0)
            if best_child[parent] < 0 or gains[node] > gains[best_child[parent]]:
                best_child[parent] = node
    keep_mask = [gain > 0 for gain in gains]
    for node, parent in enumerate(parents):
        if parent != node:
            keep_mask[node] = keep_mask[parent] and (
                keep_mask[node] or best_child[parent] == node
            )
    return np.array(keep_mask)


def main_texts(pages: list[str], model: ExtractionModel) -> list[str]:
    """Extract the main text of each page in a batch."""
    nodes = parse_pages(pages)
    candidates = CandidateNodes(nodes)
    logits = np.zeros(len(nodes.text))
    logits[candidates.places] = model.forest.logits(features(candidates, model.names))
    # Average over text fragments split by inline elements, so they are kept or dropped together.
    leaves = np.flatnonzero(candidates.own_chars)
    line_ids = np.unique(
        nodes.block[leaves] << 32 | nodes.parent[leaves], return_inverse=True
    )[1]
    logits[leaves] = (np.bincount(line_ids, logits[leaves]) / np.bincount(line_ids))[
        line_ids
    ]
    # A child's logit is conditional on its parent being kept, so it must not boost the parent.
    child_gains = np.bincount(
        nodes.parent, logits.clip(0) * (nodes.depth > 0), len(logits)
    )
    selected = leaves[decode(nodes, logits - child_gains)[leaves]]
    return [
        nodes.joined(page_leaves)
        for page_leaves in np.split(
            selected, np.searchsorted(selected, nodes.roots[1:])
        )
    ]


def main_text(html_col: str, model: ExtractionModel) -> Column:
    """Extract the article from an HTML column, removing menus, ads, comments and other boilerplate.

    Character references are decoded, whitespace within a block is collapsed to a single space, and
    blocks are joined with newlines in document order; `<br>` ends a block. The whole page is
    parsed, however long, deeply nested or malformed. A null or empty page, or one without an
    article, yields an empty string.
    """

    @F.arrow_udf("string")
    def extract_main_text(pages: pa.Array) -> pa.Array:
        batches = (
            main_texts(pages[rows].to_pylist(), model)
            for rows in slices(pages, _SLICE_BYTES)
        )
        arrays = [pa.array(batch, pa.string()) for batch in batches]
        return pa.chunked_array(arrays, pa.string()).combine_chunks()

    return extract_main_text(F.make_valid_utf8(text_or_empty(html_col)))


def extract(pages: DataFrame, model: ExtractionModel) -> DataFrame:
    """Return `page_id`, `url`, `text` (the `main_text` of `html`) and `n_chars` for each row.

    Duplicate rows are preserved, an empty input produces no rows, and extra columns are ignored.
    """
    text_df = pages.select("page_id", "url", main_text("html", model).alias("text"))
    return text_df.withColumn("n_chars", F.length("text").cast("long"))
