"""Format preference pairs as training examples: one shared prompt and two completions with loss masks.

A preference loss compares two responses to the same prompt. The common prefix of the two conversations is therefore
rendered and encoded once, and the loss covers only the assistant turns after they diverge.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from coursecast.llm.tables import to_struct, let, with_fields
from coursecast.llm.tokenizing import Tokenizer
from coursecast.llm.words import sanitize_utf8

UNKNOWN_ROLE = "unknown"
_IDS = pa.list_(pa.int32())
_MASK = pa.list_(pa.bool_())
_ENCODED_PAIR_TYPE = pa.struct(
    {
        "prompt_ids": _IDS,
        "chosen_ids": _IDS,
        "chosen_mask": _MASK,
        "rejected_ids": _IDS,
        "rejected_mask": _MASK,
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``start``, role, newline, text, ``end``, newline. Defaults to ChatML.

    The two special tokens use the tokenizer's first two unused ids. The same strings inside a message are encoded
    as ordinary text, which prevents special token injection.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_role: str = "assistant"

    def render(self, turns: Column) -> Column:
        def render_turn(turn: Column) -> Column:
            return F.concat(
                F.lit(self.start),
                turn["role"],
                F.lit("\n"),
                turn["text"],
                F.lit(f"{self.end}\n"),
            )

        return F.array_join(F.transform(turns, render_turn), "")

    def encode(
        self, turns: Sequence[Mapping[str, str]], tokenizer: Tokenizer
    ) -> tuple[list[int], list[bool]]:
        """Return token ids and a loss mask that is true for the text and end token of each ``trained_role`` turn."""
        token_ids, loss_mask = [], []
        for turn in turns:
            header = [tokenizer.first_free_id, *tokenizer.encode(f"{turn['role']}\n")]
            body = [*tokenizer.encode(turn["text"]), tokenizer.first_free_id + 1]
            separator = tokenizer.encode("\n")
            token_ids += header + body + separator
            loss_mask += (
                [False] * len(header)
                + [turn["role"] == self.trained_role] * len(body)
                + [False] * len(separator)
            )
        return token_ids, loss_mask


def collect_turns(turns: DataFrame) -> DataFrame:
    """Aggregate rows of ``conv_id``, ``turn``, ``role`` and ``text`` into an ordered ``turns`` array per conversation.

    Duplicate rows and rows with a null ``conv_id`` are dropped. Turns are sorted by number, nulls last, with ties broken
    by role and text. Each conversation is one training example, so it is returned as a single row.
    """
    sorted_turns = F.sort_array(
        F.collect_set(
            F.struct(F.isnull("turn").alias("is_last"), "turn", "role", "text")
        )
    )
    messages = F.transform(
        sorted_turns, lambda turn: to_struct(role=turn["role"], text=turn["text"])
    )
    return (
        turns.where(F.col("conv_id").isNotNull())
        .groupBy("conv_id")
        .agg(messages.alias("turns"))
    )


def format_preferences(
    pairs: DataFrame, tokenizer: Tokenizer, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format each row's ``chosen`` and ``rejected`` conversations, which are arrays of ``role`` and ``text`` structs.

    Adds or overwrites these columns, without a shuffle:

    * ``shared_turns``, the length of the longest common prefix; turns must match exactly on role and text.
    * ``prompt``, ``chosen_text`` and ``rejected_text``. The prompt and a completion make up the whole conversation.
    * ``prompt_ids``, ``chosen_ids``, ``chosen_mask``, ``rejected_ids`` and ``rejected_mask``; nothing is truncated.
    * ``status``: ``ok``, or why the pair has no training signal: ``identical``, ``no_prompt`` if the first turns differ,
      or ``no_answer`` if a completion has no turn from the trained role. These pairs are still formatted.

    Null conversations and texts are treated as empty, and null roles default to ``UNKNOWN_ROLE``. Rows are formatted
    independently and are not deduplicated. Empty input returns an empty DataFrame.
    """

    @F.arrow_udf(from_arrow_type(_ENCODED_PAIR_TYPE))
    def encode(split_pairs: pa.Array) -> pa.Array:
        def encode_pair(pair: Mapping[str, list]) -> tuple[list, ...]:
            prompt, chosen, rejected = (
                template.encode(turns, tokenizer) for turns in pair.values()
            )
            return prompt[0], *chosen, *rejected

        return pa.concat_arrays(
            [
                pa.array([encode_pair(pair.as_py())], _ENCODED_PAIR_TYPE)
                for pair in split_pairs
            ]
        )

    def build_output_fields(split_pair: Column) -> Column:
        prompt = split_pair["prompt"]
        chosen = split_pair["chosen"]
        rejected = split_pair["rejected"]
        encoded = encode(split_pair)
        has_answer = [
            F.array_contains(completion["role"], template.trained_role)
            for completion in (chosen, rejected)
        ]
        status = (
            F.when(F.array_size(chosen) + F.array_size(rejected) == 0, "identical")
            .when(F.array_size(prompt) == 0, "no_prompt")
            .when(~(has_answer[0] & has_answer[1]), "no_answer")
            .otherwise("ok")
        )
        return to_struct(
            shared_turns=F.array_size(prompt),
            status=status,
            prompt=template.render(prompt),
            chosen_text=template.render(chosen),
            rejected_text=template.render(rejected),
            **{name: encoded[name] for name in _ENCODED_PAIR_TYPE.names},
        )

    cleaned_pair = to_struct(
        chosen=_fill_null_turns("chosen"), rejected=_fill_null_turns("rejected")
    )
    return with_fields(
        pairs, let(cleaned_pair, _split_common_prefix), build_output_fields
    )


def _fill_null_turns(turns_column: str) -> Column:
    def clean_turn(turn: Column) -> Column:
        role = sanitize_utf8(turn["role"])
        text = sanitize_utf8(turn["text"])
        return to_struct(
            role=F.coalesce(role, F.lit(UNKNOWN_ROLE)), text=F.coalesce(text, F.lit(""))
        )

    return F.coalesce(F.transform(turns_column, clean_turn), F.array())


def _split_common_prefix(pair: Column) -> Column:
    """Split two conversations into their common prefix (the prompt) and the remaining turns of each."""
    chosen = pair["chosen"]
    rejected = pair["rejected"]
    turn_matches = F.array_append(
        F.zip_with(chosen, rejected, lambda left, right: left.eqNullSafe(right)), False
    )

    def split_at(prefix_length: Column) -> Column:
        chosen_suffix, rejected_suffix = (
            F.slice(turns, prefix_length + 1, F.array_size(turns))
            for turns in (chosen, rejected)
        )
        return to_struct(
            prompt=F.slice(chosen, 1, prefix_length),
            chosen=chosen_suffix,
            rejected=rejected_suffix,
        )

    return let(F.array_position(turn_matches, False).cast("int") - 1, split_at)
