"""Format conversations for fine-tuning, with a loss mask over the assistant's turns."""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import chain, groupby, pairwise
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offermill.llm.chat_grammar import ChatTemplate, Turn
from offermill.llm.row_streams import batch_rows_by_size, map_rows

_PARTS_SCHEMA = (
    "conv_id long, section long, part int, whole boolean, formatted string, "
    "loss_spans array<struct<start: int, end: int>>"
)
_SUMMARY_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long"
)


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_section: int = 1_024,
    part_chars: int = 2**21,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as round-trippable strings.

    Returns ``conv_id``, ``section``, ``part``, ``whole``, ``formatted`` and ``loss_spans`` (the
    code point ranges of text from ``loss_roles``). A conversation normally produces one row with
    ``whole`` set. Very long ones are split at turn boundaries and can be reassembled by
    concatenating in section (nulls last) and part order. Sections spread turns across tasks by
    turn number, and parts of about ``part_chars`` characters limit memory use per task.

    Turns are sorted by ``turn``, role and text, with nulls last; duplicate rows are kept. Null text
    is treated as empty, null or unknown roles are preserved, and null ids form one conversation.
    Other columns are ignored, and empty input produces empty output.
    """

    def render(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (conv_id, section), group in groupby(rows, itemgetter(0, 1)):
            first_row = next(group)
            has_other_sections = first_row[-1] is None
            group = group if has_other_sections else chain([first_row], group)
            batches = batch_rows_by_size(
                (Turn(role, text) for *_, role, text in group), part_chars
            )
            for part, (batch, next_batch) in enumerate(
                pairwise(chain(batches, [None]))
            ):
                formatted, parsed = template.render(batch)
                spans = [
                    (start, end)
                    for turn, start, end in parsed
                    if turn.role in loss_roles
                ]
                is_whole = section == 0 and not (
                    has_other_sections or part or next_batch
                )
                yield conv_id, section, part, is_whole, formatted, spans

    sectioned_df = turns_df.select(
        F.col("conv_id").cast("long"),
        F.floor(F.col("turn") / turns_per_section).alias("section"),
        "turn",
        "role",
        F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text"),
    )
    # A leading sentinel row (null text) in section 0 marks conversations with other sections.
    sentinel_df = (
        sectioned_df.filter(~F.col("section").eqNullSafe(0))
        .select("conv_id")
        .distinct()
    )
    sort_keys = [
        "conv_id",
        "section",
        F.col("text").isNotNull(),
        "turn",
        "role",
        "text",
    ]
    sorted_df = (
        sectioned_df.unionByName(
            sentinel_df.withColumn("section", F.lit(0)), allowMissingColumns=True
        )
        .repartition("conv_id", "section")
        .sortWithinPartitions(*map(F.asc_nulls_last, sort_keys))
    )
    return map_rows(sorted_df, render, _PARTS_SCHEMA)


def summarize_formatted_conversations(
    df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and checksums for validating formatted conversations against their source.

    ``turns_sha256`` hashes the role (empty if null), newline, text and newline of all ``n_turns``.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text in the loss spans. SHA-256 is
    sequential, so the parts of a long conversation are streamed in order through a single task.
    Unsplit conversations are not shuffled.
    """

    def summarize(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, parts in groupby(rows, itemgetter(0)):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            num_turns = loss_chars = total_chars = 0
            for _, text, spans in parts:
                total_chars += len(text)
                for turn, _, _ in template.parse(text):
                    num_turns += 1
                    turns_hash.update(f"{turn.role or ''}\n{turn.text}\n".encode())
                for span in spans:
                    loss_text = template.unescape(text[span["start"] : span["end"]])
                    loss_chars += len(loss_text)
                    loss_hash.update(loss_text.encode())
            yield conv_id, num_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), total_chars

    parts_df = df.filter(~F.col("whole")).repartition("conv_id")
    parts_df = parts_df.sortWithinPartitions(
        "conv_id", F.asc_nulls_last("section"), "part"
    )
    columns = ["conv_id", "formatted", "loss_spans"]
    unsplit_summary_df = map_rows(
        df.filter("whole").select(columns), summarize, _SUMMARY_SCHEMA
    )
    return unsplit_summary_df.union(
        map_rows(parts_df.select(columns), summarize, _SUMMARY_SCHEMA)
    )
