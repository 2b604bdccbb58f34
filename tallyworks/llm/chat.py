"""Format conversations as training text with a loss mask, and parse that text back."""

import hashlib
import re
from collections.abc import Iterator, Mapping
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.numbers import floor_div
from tallyworks.llm.spans import ARROW_SPANS_TYPE, SPANS_TYPE
from tallyworks.llm.template_compiler import Template
from tallyworks.llm.words import chunks
from tallyworks.operators.joins import lookup_small
from tallyworks.operators.ordered import running_aggregates_in_slices, total
from tallyworks.operators.skew import apply_with_single_shuffle

_DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, "
    "loss_chars long, loss_sha256 string, formatted_chars long"
)


class ChatFormat(NamedTuple):
    """A chat template, its constants, and the control strings to escape to prevent injection."""

    template: str
    constants: Mapping[str, object]
    controls: tuple[str, ...]


INSTRUCT = ChatFormat(
    """
    {{- bos_token -}}
    {%- for message in messages -%}
        {%- if message.role == 'user' -%}
            [INST]{{ message.text }}[/INST]
        {%- elif message.role == 'assistant' -%}
            [REPLY]{% generation %}{{ message.text }}{% endgeneration %}{{ eos_token }}
        {%- else -%}
            [ROLE]{{ message.role }}[TEXT]{{ message.text }}[/TEXT]
        {%- endif -%}
    {%- endfor -%}
    {%- if add_generation_prompt -%} [REPLY] {%- endif -%}
    """,
    {"bos_token": "<s>", "eos_token": "</s>"},
    ("<s>", "</s>", "[INST]", "[/INST]", "[REPLY]", "[ROLE]", "[TEXT]", "[/TEXT]"),
)

_INSTRUCT_TURN = re.compile(
    r"\[INST\](?P<user>.*?)\[/INST\]|\[REPLY\](?P<assistant>.*?)</s>"
    r"|\[ROLE\](?P<role>.*?)\[TEXT\](?P<other>.*?)\[/TEXT\]",
    re.DOTALL,
)


class ControlStringEscaper:
    """Escapes each control string (case-insensitive) with a backslash after its first character.

    A control string that already looks escaped gets an extra backslash, so escaping is
    reversible. All other text is unchanged, including backslashes.
    """

    def __init__(self, controls: tuple[str, ...]):
        reserved = {control[:1].lower() for control in controls} | {"\\"}
        if any(
            len(control) < 2 or reserved & set(control[1:].lower())
            for control in controls
        ):
            raise ValueError(
                "a control string is too short, or holds the start of another"
            )
        splits = [
            (re.escape(control[0]), re.escape(control[1:])) for control in controls
        ]
        head_pattern = (
            "|".join(rf"{head}(?=\\*{tail})" for head, tail in splits) or "(?!)"
        )
        self._whole = re.compile(f"({head_pattern})", re.IGNORECASE)
        self._broken = re.compile(rf"({head_pattern})\\", re.IGNORECASE)

    def escape(self, text: str) -> str:
        """Escape every control string in ``text``."""
        return self._whole.sub(r"\1\\", text)

    def unescape(self, text: str) -> str:
        """Reverse ``escape`` and return the original text."""
        return self._broken.sub(r"\1", text)


def format_conversations(
    turns: DataFrame,
    chat_format: ChatFormat = INSTRUCT,
    *,
    add_generation_prompt: bool = False,
    turns_per_part: int = 1_000,
) -> DataFrame:
    """Render each ``conv_id`` from rows with ``turn``, ``role`` and ``text`` columns.

    Returns ``conv_id``, the formatted ``text`` and its ``loss_spans`` as code point offsets. To
    bound task memory, a long conversation is split into ``n_parts`` rows; concatenating their
    texts in ``part`` order gives the full text.

    Rows are ordered by turn (nulls last), then by role and text. Duplicate rows are rendered
    again. A null role or text is treated as empty, rows with a null ``conv_id`` are dropped, and
    other columns are ignored.
    """
    constants = {
        **chat_format.constants,
        "add_generation_prompt": add_generation_prompt,
    }
    template = Template(chat_format.template, constants)
    escape = ControlStringEscaper(chat_format.controls).escape

    def render(parts: pa.Array, lengths: pa.Array) -> pa.Array:
        rendered = []
        for part, length in zip(parts, lengths.to_pylist()):
            rows = part.as_py()
            messages = [(escape(row["role"]), escape(row["text"])) for row in rows]
            rendered.append(template.render(messages, rows[0]["index"], length))
        return pa.array(
            rendered, pa.struct({"text": pa.string(), "loss_spans": ARROW_SPANS_TYPE})
        )

    rendered_col = F.arrow_udf(
        render, f"struct<text: string, loss_spans: {SPANS_TYPE}>"
    )("turns", "length")
    n_parts = F.ceil(F.col("length") / turns_per_part).alias("n_parts")
    rendered_df = _chunk_turns(turns, turns_per_part).select(
        "conv_id", "part", n_parts, rendered_col.alias("page")
    )
    return rendered_df.select("conv_id", "part", "n_parts", "page.*")


def parse_formatted_conversations(formatted: DataFrame) -> DataFrame:
    """Parse ``INSTRUCT``-formatted text to verify that the turns and loss mask round-trip.

    Returns one row per ``conv_id`` with ``n_turns``, ``turns_sha256`` (over every role and text,
    each followed by a newline), ``loss_chars`` and ``loss_sha256`` (over the unescaped text in the
    loss spans), and ``formatted_chars``. Multipart conversations are hashed incrementally.
    """
    unescape = ControlStringEscaper(INSTRUCT.controls).unescape

    def compute_digest(conv_id: int, parts: Iterator[dict]) -> dict:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for part in parts:
            formatted_chars += len(part["text"])
            for turn in _INSTRUCT_TURN.finditer(part["text"]):
                role = (
                    turn.lastgroup if turn["role"] is None else unescape(turn["role"])
                )
                turns_hash.update(
                    f"{role}\n{unescape(turn[turn.lastgroup])}\n".encode()
                )
                n_turns += 1
            for span in part["loss_spans"]:
                loss_text = unescape(part["text"][span["start"] : span["end"]])
                loss_hash.update(loss_text.encode())
                loss_chars += len(loss_text)
        return {
            "conv_id": conv_id,
            "n_turns": n_turns,
            "turns_sha256": turns_hash.hexdigest(),
            "loss_chars": loss_chars,
            "loss_sha256": loss_hash.hexdigest(),
            "formatted_chars": formatted_chars,
        }

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for chunk in chunks(batches) for part in chunk.to_pylist())
        digests = (
            compute_digest(*group) for group in groupby(parts, itemgetter("conv_id"))
        )
        while digest_batch := list(islice(digests, 10_000)):
            yield pa.RecordBatch.from_pylist(digest_batch)

    is_single_part = F.col("n_parts") == 1
    multipart = formatted.filter(~is_single_part).repartition("conv_id")
    multipart_digests = multipart.sortWithinPartitions("conv_id", "part").mapInArrow(
        digest_partition, _DIGEST_SCHEMA
    )
    return (
        formatted.filter(is_single_part)
        .mapInArrow(digest_partition, _DIGEST_SCHEMA)
        .unionByName(multipart_digests)
    )


def _chunk_turns(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Return one row per ``part`` with its sorted ``turns`` and its conversation's ``length``."""
    valid_turns = turns.filter(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"),
        "turn",
        *[F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")],
    )
    order = [F.col("turn").asc_nulls_last(), "role", "text"]

    def group_into_parts(indexed: DataFrame) -> DataFrame:
        part = floor_div("index", turns_per_part).alias("part")
        sorted_turns = F.sort_array(F.collect_list(F.struct("index", "role", "text")))
        return indexed.groupBy("conv_id", "length", part).agg(
            sorted_turns.alias("turns")
        )

    def chunk_regular_keys(df: DataFrame) -> DataFrame:
        conv_window = Window.partitionBy("conv_id")
        index = F.row_number().over(conv_window.orderBy(*order)).cast("long") - 1
        return group_into_parts(
            df.withColumns({"index": index, "length": F.count("*").over(conv_window)})
        )

    def chunk_hot_keys(df: DataFrame) -> DataFrame:
        indexed = running_aggregates_in_slices(
            df, ["conv_id"], order, {"index": total(F.lit(1))}
        )
        lengths = df.groupBy("conv_id").agg(F.count("*").alias("length"))
        return group_into_parts(
            lookup_small(indexed.fillna({"index": 0}), lengths, ["conv_id"])
        )

    return apply_with_single_shuffle(
        valid_turns, ["conv_id"], chunk_regular_keys, for_hot=chunk_hot_keys
    )
