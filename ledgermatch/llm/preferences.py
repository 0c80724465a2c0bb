"""Format preference pairs as training examples: one shared prompt and two completions with loss masks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermatch.llm.tasks import Columns, flat_map_rows, share, slices
from ledgermatch.llm.vocabularies import load_byte_encoding, encode_plain
from ledgermatch.operators.joins import lookup_join, union_by_name
from ledgermatch.operators.ordered import row_number, with_window_measures
from ledgermatch.operators.skew import hot_key_condition
from ledgermatch.sources.scratch import materialize

TURNS_PER_ROW = 1024

EXAMPLE_SCHEMA = ", ".join(
    f"{part}_turns long, {part} string, {part}_ids array<int>, {part}_mask array<boolean>"
    for part in ("prompt", "chosen", "rejected")
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as `opening`, role, newline, text, `closing`, newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"
    missing_role: str = "unknown"

    def render(
        self, turns: Sequence[Mapping], encoding: tiktoken.Encoding
    ) -> tuple[str, list[int], list[bool]]:
        """Return the text, its token ids, and a loss mask that is true for the trained role's text and `closing`.

        Special tokens that appear within a role or text are encoded as plain text.
        """
        opening_id, closing_id, newline_id = map(
            encoding.encode_single_token, (self.opening, self.closing, "\n")
        )
        texts, token_ids, loss_mask = [], [], []
        for turn in turns:
            role = turn["role"] or self.missing_role
            text = turn["text"] or ""
            header = [opening_id, *encode_plain(encoding, role), newline_id]
            body = [*encode_plain(encoding, text), closing_id]
            texts.append(f"{self.opening}{role}\n{text}{self.closing}\n")
            token_ids += [*header, *body, newline_id]
            loss_mask += (
                [False] * len(header)
                + [role == self.trained_role] * len(body)
                + [False]
            )
        return "".join(texts), token_ids, loss_mask


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    ranks_file: str | None = None,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = TURNS_PER_ROW,
) -> DataFrame:
    """Build one training example per `conv_id` from two tables of turns (`conv_id`, `turn`, `role`, `text`).

    The longest common prefix of turns, matched on number, role and text, is rendered once as `prompt`.
    The remaining turns on each side become `chosen` and `rejected`. Each part has a turn count, token
    ids and a loss mask, which is all false for the prompt. An example is `trainable` if both completions
    contain a turn of the trained role, which excludes identical pairs and pairs with a missing side.

    Turns are deduplicated and ordered by number, role and text, nulls first. A null text is treated as
    empty, a null role as `unknown`, and a null `conv_id` as a regular key. Conversations with more than
    `turns_per_row` turns are split across rows; concatenate their texts, ids and masks in `segment`
    order to reassemble them. Other columns are ignored.
    """
    message = F.struct("turn", "role", "text", F.col("role") == template.trained_role)
    message = message.cast(
        "struct<turn:long, role:string, text:string, trained:boolean>"
    )
    labeled_messages = chosen.select(
        "conv_id", message.alias("message"), F.lit(True).alias("chosen")
    ).union(rejected.select("conv_id", message, F.lit(False)))
    is_hot = hot_key_condition(labeled_messages, ["conv_id"])
    unskewed_messages = _deduplicate_messages(
        (
            labeled_messages if is_hot is None else labeled_messages.filter(~is_hot)
        ).repartition("conv_id")
    )
    conversation_window = Window.partitionBy("conv_id")
    position = F.row_number().over(conversation_window.orderBy("message"))
    numbered_dfs = [
        unskewed_messages.withColumns(
            {
                **_divergence_columns(lambda expr: expr.over(conversation_window)),
                "place": position,
            }
        )
    ]
    if is_hot is not None:
        numbered_dfs.append(
            _number_skewed_messages(labeled_messages.filter(is_hot), is_hot)
        )
    examples = union_by_name(
        *(_group_into_segments(messages, turns_per_row) for messages in numbered_dfs)
    )
    return _render_examples(
        examples,
        load_byte_encoding(ranks_file, (template.opening, template.closing)),
        template,
    )


def _deduplicate_messages(labeled_messages: DataFrame) -> DataFrame:
    """Deduplicate messages within each conversation and flag which sides contain them."""
    return labeled_messages.groupBy("conv_id", "message").agg(
        F.max("chosen").alias("chosen"), F.max(~F.col("chosen")).alias("rejected")
    )


def _divergence_columns(
    per_conversation: Callable[[Column], Column],
) -> dict[str, Column]:
    """Build `fork` and `trainable`. Both sides share a sort order, so they diverge at the first unmatched message."""
    message = F.col("message")
    is_unmatched = F.col("chosen") != F.col("rejected")
    divergence_point = per_conversation(F.min(F.when(is_unmatched, message)))
    chosen_has_trained_turn, rejected_has_trained_turn = (
        per_conversation(F.max(F.when(F.col(side) & message["trained"], message)))
        >= divergence_point
        for side in ("chosen", "rejected")
    )
    return {
        "fork": divergence_point,
        "trainable": F.coalesce(
            chosen_has_trained_turn & rejected_has_trained_turn, F.lit(False)
        ),
    }


def _number_skewed_messages(labeled_messages: DataFrame, is_hot: Column) -> DataFrame:
    """Add `_divergence_columns` and a row number (`place`) for conversations too large for a single task."""
    messages = materialize(_deduplicate_messages(labeled_messages))
    divergence_points = messages.groupBy("conv_id").agg(
        *(
            expr.alias(name)
            for name, expr in _divergence_columns(lambda expr: expr).items()
        )
    )
    joined = lookup_join(messages, divergence_points, ["conv_id"], is_hot=is_hot)
    return with_window_measures(
        joined, ["conv_id"], ["message"], sized_like=messages, place=row_number()
    )


def _group_into_segments(messages: DataFrame, turns_per_row: int) -> DataFrame:
    is_prompt = F.col("fork").isNull() | (F.col("message") < F.col("fork"))
    part_conditions = {
        "prompt": is_prompt,
        "chosen": ~is_prompt & F.col("chosen"),
        "rejected": ~is_prompt & F.col("rejected"),
    }
    return messages.groupBy(
        "conv_id",
        F.floor((F.col("place") - 1) / turns_per_row).alias("segment"),
        "trainable",
    ).agg(
        *(
            F.sort_array(F.collect_list(F.when(condition, F.col("message")))).alias(
                part
            )
            for part, condition in part_conditions.items()
        ),
        F.sum(F.octet_length("message.text")).alias("size"),
    )


def _render_examples(
    examples: DataFrame, encoding: tiktoken.Encoding, template: ChatTemplate
) -> DataFrame:
    broadcast_encoding = share(examples.sparkSession, encoding)

    def render_columns(batch: pa.RecordBatch) -> Iterator[tuple[str, Sequence]]:
        for part in ("prompt", "chosen", "rejected"):
            texts, token_ids, masks = zip(
                *(
                    template.render(turns, broadcast_encoding.value)
                    for turns in batch[part].to_pylist()
                )
            )
            yield f"{part}_turns", batch[part].value_lengths()
            yield part, texts
            yield f"{part}_ids", token_ids
            yield f"{part}_mask", (
                [[False] * len(mask) for mask in masks] if part == "prompt" else masks
            )

    def render_batch(batch: pa.RecordBatch) -> tuple[pa.Array, Columns]:
        return pa.arange(0, len(batch)), dict(render_columns(batch))

    passthrough_columns = ["conv_id", "segment", "trainable"]
    return flat_map_rows(
        examples,
        render_batch,
        EXAMPLE_SCHEMA,
        passthrough_columns,
        lambda batches: slices(batches, "size"),
    )
