"""Render chat logs for training, dropping conversations that are a prefix of a longer one.

Serving logs store the full history with every request, so a chat with ten exchanges is logged ten times. This module
uses only Spark SQL. Turns are hashed in blocks of turn numbers, so hashing never needs a whole conversation at once.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.expressions import literal, named_columns
from tallyhouse.llm.steps import digest, read_corpus, store
from tallyhouse.operators.joins import anti_join, skew_aware_join

_BLOCK_KEY = ["conv_id", "block"]
_TURN_KEY = ["conv_id", "turn", "role", "digest"]
_TURN_ORDER = "turn, role, digest"
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, the role, a newline, the text, ``closing`` and a newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"

    def disarmed(self, text_expr: str) -> str:
        """Return SQL that escapes turn markers in the text by inserting a space, preventing turn injection."""
        for marker in (self.opening, self.closing):
            text_expr = f"replace({text_expr}, {literal(marker)}, {literal(f'{marker[:1]} {marker[1:]}')})"
        return text_expr


def find_maximal_conversations(
    conversations: DataFrame, block_turns: int = 1024
) -> DataFrame:
    """Return ``conv_id``, ``n_turns`` and ``n_copies`` for conversations that are not a prefix of a longer one.

    Conversations are compared by the roles and texts of their turns, not by turn numbers. Among duplicates, the
    smallest id is kept. Nulls and duplicate rows are handled as in :func:`format_chats`.
    """
    return _drop_prefix_conversations(
        _hash_turns(_prepare_turns(conversations, block_turns))
    )


def format_chats(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    block_turns: int = 1024,
    part_turns: int | None = None,
) -> DataFrame:
    """Render the maximal conversations from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    The result has ``conv_id``, ``part``, ``n_parts``, the conversation's ``n_turns`` and ``n_copies``, the
    ``text``, and ``loss_spans``: the character ranges (zero-based, end-exclusive) of the trained role's texts,
    including their closing markers. Each conversation is one row by default. If that could be too large, set
    ``part_turns`` to split it into parts of that many turns; concatenating them in order gives the full transcript.

    Rows with a null ``conv_id`` are dropped. A null turn defaults to -1, a null role to ``unknown`` and a null text
    to an empty string. Text is never truncated. Identical rows are deduplicated. Distinct rows with the same turn
    number are all kept, ordered by role and then by the text's SHA-256. Other columns are ignored, and empty input
    produces empty output.
    """
    turns = _prepare_turns(conversations, block_turns)
    hashed_turns = _hash_turns(turns)
    if part_turns:
        parts = hashed_turns.selectExpr(
            *_TURN_KEY, f"int(place div {part_turns}) AS part"
        )
        turns = skew_aware_join(turns, parts, _TURN_KEY)
        n_parts = f"int((n_turns - 1) div {part_turns} + 1)"
    else:
        turns = turns.selectExpr("*", "0 AS part")
        n_parts = "1"
    turns_by_part = turns.groupBy("conv_id", "part").agg(
        *named_columns(turns=f"sort_array(collect_set(struct({_TURN_ORDER}, text)))")
    )
    maximal_parts = skew_aware_join(
        turns_by_part,
        _drop_prefix_conversations(hashed_turns).selectExpr(
            "*", f"{n_parts} AS n_parts"
        ),
        ["conv_id"],
    )
    return _render_blocks(
        maximal_parts, template, ["conv_id", "part", "n_parts", "n_turns", "n_copies"]
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render logged conversations as ChatML with loss spans, excluding prefixes of longer conversations."""
    return format_chats(read_corpus(spark, data_dir, "conversations"))


def _prepare_turns(conversations: DataFrame, block_turns: int) -> DataFrame:
    normalized = conversations.filter("conv_id IS NOT NULL").selectExpr(
        "conv_id",
        "coalesce(bigint(turn), -1) AS turn",
        "coalesce(string(role), 'unknown') AS role",
        "coalesce(string(text), '') AS text",
    )
    return normalized.selectExpr(
        "*", f"turn div {block_turns} AS block", f"{digest('text')} AS digest"
    )


def _hash_turns(turns: DataFrame) -> DataFrame:
    """Drop the text, deduplicate turns, and add their position (``place``) and a 93-bit hash of position, role and text."""
    high_hash, low_hash = (f"xxhash64({salt}, place, role, digest)" for salt in (1, 2))
    turn_hash = f"cast(cast({high_hash} AS decimal(19)) * 1000000000 + pmod({low_hash}, 1000000000) AS decimal(28))"
    fingerprints = store(turns.drop("text").distinct())
    return store(
        _with_exclusive_prefix_sum(fingerprints, "1", "place").selectExpr(
            "*", f"{turn_hash} AS term"
        )
    )


def _drop_prefix_conversations(hashed_turns: DataFrame) -> DataFrame:
    """Drop duplicate and prefix conversations, matching on a rolling hash (the sum of the turn hashes)."""
    proper_prefixes = _with_exclusive_prefix_sum(hashed_turns, "term", "prefix").filter(
        "place > 0"
    )
    conversation_hashes = hashed_turns.groupBy("conv_id").agg(
        *named_columns(prefix="sum(term)", place="count(*)")
    )
    deduplicated = conversation_hashes.groupBy("prefix", "place").agg(
        *named_columns(conv_id="min(conv_id)", n_copies="count(*)")
    )
    return anti_join(deduplicated, proper_prefixes, ["prefix", "place"]).selectExpr(
        "conv_id", "place AS n_turns", "n_copies"
    )


def _with_exclusive_prefix_sum(
    turns: DataFrame, value_expr: str, output_col: str
) -> DataFrame:
    """Add the sum of ``value_expr`` over the conversation's earlier turns, as a block offset plus a within-block sum."""
    block_offsets = (
        turns.groupBy(*_BLOCK_KEY)
        .agg(*named_columns(total=f"sum({value_expr})"))
        .selectExpr(
            *_BLOCK_KEY,
            f"sum(total) OVER (PARTITION BY conv_id ORDER BY block {_PRECEDING_ROWS_FRAME}) AS carried",
        )
    )
    within_block_sum = f"sum({value_expr}) OVER (PARTITION BY conv_id, block ORDER BY {_TURN_ORDER} {_PRECEDING_ROWS_FRAME})"
    return turns.join(block_offsets, _BLOCK_KEY).selectExpr(
        *turns.columns,
        f"coalesce(carried, 0) + coalesce({within_block_sum}, 0) AS {output_col}",
    )


def _render_blocks(
    blocks: DataFrame, template: ChatTemplate, columns: list[str]
) -> DataFrame:
    rendered_turns = f"""transform(turns, turn -> named_struct(
        'head', concat({literal(template.opening)}, {template.disarmed("turn.role")}, '\\n'),
        'body', concat({template.disarmed("turn.text")}, {literal(template.closing)}),
        'trained', turn.role = {literal(template.trained_role)}))"""
    start = "so_far.length + length(piece.head)"
    end = f"{start} + length(piece.body)"
    loss_spans = f"""aggregate(
        pieces,
        named_struct('length', 0, 'spans', cast(array() AS array<struct<start: int, end: int>>)),
        (so_far, piece) -> named_struct(
            'length', {end} + 1,
            'spans', if(
                piece.trained, concat(so_far.spans, array(named_struct('start', {start}, 'end', {end}))), so_far.spans
            )),
        so_far -> so_far.spans)"""
    text = "array_join(transform(pieces, piece -> concat(piece.head, piece.body, '\\n')), '')"
    return blocks.selectExpr(*columns, f"{rendered_turns} AS pieces").select(
        *columns, *named_columns(text=text, loss_spans=loss_spans)
    )
