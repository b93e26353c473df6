"""Turning logged conversations into training texts. It uses built-in functions only.

A service that logs every request stores a conversation again each time it grows. Such snapshots are found by a
rolling hash over the turns: a conversation is a snapshot of another if its last hash is one of the other's
earlier hashes. Only the conversations that no other continues are rendered.

The input has one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``. Other columns are ignored.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.prefix_sums import with_running_totals
from skyledger.llm.steps import stored
from skyledger.operators.joins import lookup

UNKNOWN_ROLE = "unknown"

# Running totals over a conversation are taken in blocks of so many turns.
_BLOCK_TURNS = 1024

# The rolling hash is four sums, each of 32 bits of every turn's SHA-256. A turn is hashed with its position.
_HASH_LANE_COLUMNS = ("lane_0", "lane_1", "lane_2", "lane_3")


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is rendered as ``before_role``, its role, ``after_role``, its text and ``after_text``."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def deduplicate_snapshots(turns: DataFrame) -> DataFrame:
    """The turns of the maximal conversations: ``conv_id``, ``position`` (from 1), ``role``, ``text``, ``n_copies``.

    Conversations are compared as sequences of role and text, whatever numbers their turns bear. Of ``n_copies``
    identical ones, that with the smallest id stays. Turns go by number, those without one last, and ties by role
    and text. A repeated row counts once, a null text is empty, a null role is ``unknown``, and the rows without
    a ``conv_id`` form one conversation.
    """
    numbered = stored(_add_turn_positions(turns), "turns")
    prefixes = stored(_compute_prefix_hashes(numbered), "prefixes")
    conversations = prefixes.groupBy("conv_id").agg(
        F.max_by("hash", "position").alias("hash")
    )
    distinct = conversations.groupBy("hash").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
    )
    continued = prefixes.select(F.col("hash_before").alias("hash")).distinct()
    maximal = distinct.join(continued, "hash", "left_anti").drop("hash")
    return lookup(numbered, maximal, ["conv_id"], "inner", nulls_match=True)


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = 10_000,
) -> DataFrame:
    """Render what :func:`collapse_snapshots` retains, one row per conversation.

    The columns are ``conv_id``, ``part``, ``n_turns``, ``n_copies``, ``text`` and ``trained_spans``. The spans mark
    what the loss is taken on: the text and closing of each turn of the trained role, in code points from 0, end
    exclusive. A conversation of more than ``turns_per_row`` turns continues in further rows, with ``part`` 1, 2, ...
    """
    body = F.concat("text", F.lit(template.after_text))
    rendered = deduplicate_snapshots(turns).select(
        "conv_id",
        "n_copies",
        "position",
        F.floor((F.col("position") - 1) / turns_per_row).alias("part"),
        F.concat(
            F.lit(template.before_role), "role", F.lit(template.after_role), body
        ).alias("text"),
        F.when(F.col("role") == template.trained_role, F.length(body)).alias("trained"),
    )
    end = F.sum(F.length("text")).over(
        Window.partitionBy("conv_id", "part").orderBy("position")
    )
    span = F.struct((F.col("end") - F.col("trained")).alias("start"), "end")
    return (
        rendered.withColumn("end", end)
        .groupBy("conv_id", "part")
        .agg(
            F.count("*").alias("n_turns"),
            F.max("n_copies").alias("n_copies"),
            F.array_join(
                F.sort_array(F.collect_list(F.struct("position", "text")))["text"], ""
            ).alias("text"),
            F.sort_array(
                F.collect_list(F.when(F.col("trained").isNotNull(), span))
            ).alias("trained_spans"),
        )
    )


def _add_turn_positions(turns: DataFrame) -> DataFrame:
    rows = turns.select(
        "conv_id",
        "turn",
        F.coalesce(F.floor(F.col("turn") / _BLOCK_TURNS), F.lit(2**63 - 1)).alias(
            "block"
        ),
        F.coalesce("role", F.lit(UNKNOWN_ROLE)).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    return with_running_totals(
        rows.distinct(),
        {"position": F.lit(1)},
        within="conv_id",
        block="block",
        order=["turn", "role", "text"],
        outline=rows.withColumn("text", F.sha2("text", 256)).distinct(),
    ).select("conv_id", "position", "role", "text")


def _compute_prefix_hashes(numbered: DataFrame) -> DataFrame:
    """For each turn, the ``hash`` of its conversation up to it, and the ``hash_before`` it."""
    digest = F.sha2(F.concat_ws(":", "position", F.length("role"), "role", "text"), 256)
    block = F.floor(F.col("position") / _BLOCK_TURNS)
    digests = stored(
        numbered.select(
            "conv_id", "position", block.alias("block"), digest.alias("digest")
        ),
        "digests",
    )
    own = {
        lane: F.conv(F.substring("digest", 8 * at + 1, 8), 16, 10).cast("long")
        for at, lane in enumerate(_HASH_LANE_COLUMNS)
    }
    return with_running_totals(
        digests, own, within="conv_id", block="block", order=["position"]
    ).select(
        "conv_id",
        "position",
        F.array(*_HASH_LANE_COLUMNS).alias("hash"),
        F.array(*(F.col(lane) - own[lane] for lane in _HASH_LANE_COLUMNS)).alias(
            "hash_before"
        ),
    )
