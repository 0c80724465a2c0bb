"""Incremental token counts that are updated after edits without re-encoding the whole document.

Byte-level BPE never merges across pre-tokens, so a text can be split at pre-token boundaries into
leaves of a few hundred characters whose token counts sum to the document total. Two segment trees
over the leaves are stored with each document: a character tree to locate the leaves affected by an
edit, and a token tree whose root is the total token count. An edit only requires re-encoding those
leaves and updating the sums on their paths to the root.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.tables import (
    alias_passthrough_columns,
    restore_passthrough_columns,
)
from ledgermatch.llm.tasks import Columns, share, with_batch_columns
from ledgermatch.llm.vocabularies import load_byte_encoding, encode_plain
from ledgermatch.operators.joins import lookup_join
from ledgermatch.operators.skew import hot_key_condition

LEAF_CHARS = 256

# A pre-token always ends before whitespace that follows non-whitespace, and before a period or comma
# (Latin or CJK) that follows a letter or digit. Each boundary depends only on the two adjacent characters.
BOUNDARY_PATTERN = re.compile(r"(?<=\S)[ \t\r\n]|(?<=[^\W_])[.,。，、]")

TREE_FIELDS = {
    "char_tree": "array<int>",
    "token_tree": "array<int>",
    "n_tokens": "long",
}
EDIT_RESULT_FIELDS = {**TREE_FIELDS, "n_edits": "long", "n_reencoded_chars": "long"}

Edit = tuple[int, int, str]


class SumTree:
    """Array-backed segment tree: node `i` is the sum of nodes `2i` and `2i + 1`, with leaves stored last."""

    def __init__(self, nodes: list[int]) -> None:
        self.nodes = nodes
        self.width = len(nodes) // 2

    @staticmethod
    def over(leaves: list[int]) -> SumTree:
        """Build a tree from `leaves`, zero-padded to a power of two."""
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        nodes = [0] * width + leaves + [0] * (width - len(leaves))
        for node in range(width - 1, 0, -1):
            nodes[node] = nodes[2 * node] + nodes[2 * node + 1]
        return SumTree(nodes)

    @property
    def total(self) -> int:
        """The sum of all leaves."""
        return self.nodes[1]

    def locate(self, position: int) -> tuple[int, int, int]:
        """Return (index, start offset, end offset) of the leaf containing `position`, clamped to the valid range."""
        position = min(position, self.total - 1)
        node, prefix_sum = 1, 0
        while node < self.width:
            node *= 2
            if self.total and prefix_sum + self.nodes[node] <= max(position, 0):
                prefix_sum += self.nodes[node]
                node += 1
        return node - self.width, prefix_sum, prefix_sum + self.nodes[node]

    def replace(self, changes: Sequence[tuple[range, list[int]]]) -> SumTree:
        """Replace leaf ranges, given in ascending order. Updates in place if the new leaves fit, otherwise rebuilds."""
        if any(len(values) > len(leaf_range) for leaf_range, values in changes):
            leaves, cursor = [], self.width
            for leaf_range, values in changes:
                leaves += self.nodes[cursor : self.width + leaf_range.start] + values
                cursor = self.width + leaf_range.stop
            return SumTree.over([leaf for leaf in leaves + self.nodes[cursor:] if leaf])
        for leaf_range, values in changes:
            for leaf, value in zip(leaf_range, values + [0] * len(leaf_range)):
                node = self.width + leaf
                delta = value - self.nodes[node]
                while node:
                    self.nodes[node] += delta
                    node //= 2
        return self


def build_token_trees(
    docs: DataFrame, ranks_file: str | None = None, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Add `char_tree`, `token_tree` and `n_tokens` to `docs`, to be stored for use by `apply_edits`.

    Rows are counted independently. Null or empty text has no tokens, and special tokens are treated as plain text.
    """
    count_tokens = _make_token_counter(docs, ranks_file)

    def build_trees(text: str | None) -> tuple:
        leaves = split_leaves(text or "", leaf_chars)
        token_tree = SumTree.over(list(map(count_tokens, leaves)))
        return (
            SumTree.over(list(map(len, leaves))).nodes,
            token_tree.nodes,
            token_tree.total,
        )

    def process_batch(batch: pa.RecordBatch) -> Columns:
        return dict(zip(TREE_FIELDS, zip(*map(build_trees, batch["text"].to_pylist()))))

    return restore_passthrough_columns(
        with_batch_columns(
            alias_passthrough_columns(docs), process_batch, _to_ddl(TREE_FIELDS)
        ),
        docs,
        *TREE_FIELDS,
    )


def apply_edits(
    trees: DataFrame,
    edits: DataFrame,
    ranks_file: str | None = None,
    leaf_chars: int = LEAF_CHARS,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Apply `edits` to `text`, update both trees and `n_tokens`, and add `n_edits` and `n_reencoded_chars`.

    An edit (`doc_id`, `start`, `length`, `replacement`) uses zero-based code point offsets into the
    original text. Edits are applied in (`start`, `length`, `replacement`) order and clipped so that they
    stay within the text and do not overlap earlier edits. A null length is treated as 0, and a null
    replacement or text as empty. Edits are deduplicated, and those with a null start or no matching
    document are ignored. Every row with a matching `doc_id` is updated.

    Hot keys are detected on `trees`, or on `sized_like` if it is given as a cheaper DataFrame to scan.
    """
    count_tokens = _make_token_counter(trees, ranks_file)
    output_fields = {"text": "string", **EDIT_RESULT_FIELDS}

    def update_document(
        text: str | None,
        char_nodes: list[int],
        token_nodes: list[int],
        doc_edits: list[Mapping] | None,
    ) -> tuple:
        if not doc_edits:
            return text, char_nodes, token_nodes, SumTree(token_nodes).total, 0, 0
        text, char_tree = text or "", SumTree(char_nodes)
        parts, changes, cursor = [], [], 0
        for leaf_range, start, end, edited_text in _edited_regions(
            text, char_tree, _clip_edits(doc_edits, len(text))
        ):
            parts += [text[cursor:start], edited_text]
            changes.append((leaf_range, split_leaves(edited_text, leaf_chars)))
            cursor = end
        char_tree = char_tree.replace(
            [(leaf_range, list(map(len, leaves))) for leaf_range, leaves in changes]
        )
        token_tree = SumTree(token_nodes).replace(
            [
                (leaf_range, list(map(count_tokens, leaves)))
                for leaf_range, leaves in changes
            ]
        )
        n_reencoded_chars = sum(map(len, parts[1::2]))
        text = "".join([*parts, text[cursor:]])
        return (
            text,
            char_tree.nodes,
            token_tree.nodes,
            token_tree.total,
            len(doc_edits),
            n_reencoded_chars,
        )

    def process_batch(batch: pa.RecordBatch) -> Columns:
        columns = (
            batch[name].to_pylist()
            for name in ("text", "char_tree", "token_tree", "edits")
        )
        return dict(zip(output_fields, zip(*map(update_document, *columns))))

    edit_struct = F.struct(
        F.col("start").cast("long").alias("start"),
        F.coalesce(F.col("length").cast("long"), F.lit(0)).alias("length"),
        F.coalesce("replacement", F.lit("")).alias("replacement"),
    )
    valid_edits = edits.filter(F.col("doc_id").isNotNull() & F.col("start").isNotNull())
    edits_by_doc = valid_edits.groupBy("doc_id").agg(
        F.sort_array(F.collect_set(edit_struct)).alias("edits")
    )
    is_hot = hot_key_condition(trees if sized_like is None else sized_like, ["doc_id"])
    joined = lookup_join(
        alias_passthrough_columns(trees, ("doc_id", "text", *TREE_FIELDS)),
        edits_by_doc,
        ["doc_id"],
        is_hot=is_hot,
    )
    return restore_passthrough_columns(
        with_batch_columns(joined, process_batch, _to_ddl(output_fields)),
        trees,
        *EDIT_RESULT_FIELDS,
    )


def split_leaves(text: str, leaf_chars: int) -> list[str]:
    """Split `text` into non-empty leaves at `BOUNDARY_PATTERN` matches.

    A remainder of up to twice `leaf_chars` is left unsplit, so that a leaf has room to grow.
    """
    leaves, start = [], 0
    while len(text) - start > 2 * leaf_chars and (
        boundary := BOUNDARY_PATTERN.search(text, start + leaf_chars)
    ):
        leaves.append(text[start : boundary.start()])
        start = boundary.start()
    return [*leaves, text[start:]] if text else []


def _clip_edits(edits: Sequence[Mapping], size: int) -> Iterator[Edit]:
    """Yield (start, end, replacement) for sorted edits, clipped to the text bounds and to avoid overlaps."""
    end = 0
    for edit in edits:
        start = min(max(edit["start"], end), size)
        end = min(max(edit["start"] + edit["length"], start), size)
        yield start, end, edit["replacement"]


def _edited_regions(
    text: str, char_tree: SumTree, edits: Iterator[Edit]
) -> Iterator[tuple[range, int, int, str]]:
    """Yield (leaf range, start offset, end offset, edited text) for each run of leaves affected by edits.

    An edit also affects the character on either side, so that the boundaries around a run stay valid.
    """
    first_leaf = 0
    last_leaf = -1
    region_start = 0
    region_end = 0
    cursor = 0
    parts = []
    for start, end, replacement in edits:
        leaf, leaf_start, _ = char_tree.locate(start - 1)
        if leaf > last_leaf:
            if parts:
                yield range(
                    first_leaf, last_leaf + 1
                ), region_start, region_end, "".join([*parts, text[cursor:region_end]])
            first_leaf = leaf
            region_start = leaf_start
            cursor = leaf_start
            parts = []
        last_leaf, _, region_end = char_tree.locate(end)
        parts += [text[cursor:start], replacement]
        cursor = end
    yield range(first_leaf, last_leaf + 1), region_start, region_end, "".join(
        [*parts, text[cursor:region_end]]
    )


def _make_token_counter(df: DataFrame, ranks_file: str | None) -> Callable[[str], int]:
    encoding = share(df.sparkSession, load_byte_encoding(ranks_file))
    return lambda text: len(encode_plain(encoding.value, text))


def _to_ddl(fields: Mapping[str, str]) -> str:
    return ", ".join(map(" ".join, fields.items()))
