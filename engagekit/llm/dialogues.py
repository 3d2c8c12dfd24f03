"""Chat training examples from every participant's point of view."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
INSTRUCTIONS = "system"
NAMELESS = "unknown"


def perspectives(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """Render each dialogue once for every participant, who becomes the assistant.

    Returns one row for each turn and participant: the conversation, ``speaker`` (whose
    view it is), turn, ``chat_role`` (assistant, user or system), ``name`` (who speaks, for
    users), ``rendered`` (the turn in chat markup) and ``train_start`` and ``train_end``, the
    code points of ``rendered`` to learn from, null where nothing is learned.  The rows of
    one conversation and speaker, joined in the order of the turns, are one example; they
    stay apart, so a conversation of any length is spread over the cluster.

    Turns with the role ``system`` stay instructions in every view.  A turn without a role
    comes from a user named ``unknown``, who gets no view.  A null text is empty.  Turns
    without a conversation form one conversation.  Repeated turns are kept.  Chat markup
    inside a text is broken by a space, so a text cannot end its own turn.  A dialogue
    without participants gives no rows.
    """
    said = turns.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"), F.col(role).alias("by"),
                        F.replace(F.coalesce(text, F.lit("")), F.lit("<|im_"), F.lit("<| im_")).alias("said"))
    people = said.where(F.col("by").isNotNull() & (F.col("by") != INSTRUCTIONS)).select(
        F.col("conversation").alias("own"), F.col("by").alias("speaker")).distinct()
    each = said.join(people, F.col("conversation").eqNullSafe(F.col("own")))
    learned = F.coalesce(F.col("by") == F.col("speaker"), F.lit(False))
    chat_role = F.when(learned, "assistant").when(F.col("by") == INSTRUCTIONS, INSTRUCTIONS).otherwise("user")
    name = F.when(chat_role == "user", F.coalesce("by", F.lit(NAMELESS)))
    head = F.concat(F.lit(OPEN), chat_role, F.coalesce(F.concat(F.lit(" name="), name), F.lit("")), F.lit("\n"))
    start = F.when(learned, F.length(head))
    return each.select(
        F.col("conversation").alias(conversation), "speaker", F.col("turn").alias(turn), chat_role.alias("chat_role"),
        name.alias("name"), F.concat(head, "said", F.lit(f"{CLOSE}\n")).alias("rendered"), start.alias("train_start"),
        (start + F.length("said") + len(CLOSE)).alias("train_end"))
