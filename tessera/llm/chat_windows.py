"""Conversations as training texts of limited length, each assistant turn a target exactly once.

A turn is written ``<s>role``, a line feed, its text and ``</s>``.  Those two
marks are escaped inside texts and can be restored.  Running totals of the
turns' tokens decide where a window ends, always between turns.  Every window
begins with the conversation's system turn, then repeats a few turns from the
window before; what is repeated is context only and masked from the loss.

The running totals also cut long conversations into stretches of some windows'
length.  Each is divided on its own, so no row ever holds more than a stretch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<s>", "</s>"
#: A line feed inside a role, which would end it; no escaped text contains this.
ROLE_BREAK = "<\\n>"
#: Windows' worth of tokens after which a conversation begins a new stretch.
STRETCH = 64


def escape(text: Column) -> Column:
    """``text`` without either mark: after the ``<`` of a mark stands a single backslash, and all others are doubled."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(text, F.lit(OPEN), F.lit("<\\s>")), F.lit(CLOSE), F.lit("<\\/s>"))


def unescape(text: Column) -> Column:
    text = F.replace(F.replace(text, F.lit("<\\s>"), F.lit(OPEN)), F.lit("<\\/s>"), F.lit(CLOSE))
    return F.replace(text, F.lit("\\\\"), F.lit("\\"))


def rough_tokens(text: Column) -> Column:
    """Words, and other visible characters one by one."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]"))


def chat_windows(turns: DataFrame, budget: int = 1024, history_turns: int = 2, history_tokens: int = 256, tokens=rough_tokens) -> DataFrame:
    """``conv_id, window, text, loss_spans, n_repeated`` from rows of ``conv_id, turn, role, text``.

    ``text`` has at most ``budget`` tokens, unless a system turn and one other
    turn alone have more: turns are never cut.  ``window`` rises within a
    conversation: it counts the turns before the window's first new one.
    ``loss_spans`` are the assistant texts to learn, as ``start`` and ``end`` in
    characters.  The first ``n_repeated`` turns of a window are in an earlier one
    too.  A conversation is ordered by ``turn``, then role and text; nulls count
    as empty, and rows without a ``conv_id`` form one conversation.  A system turn
    is repeated only if the conversation begins with it.
    """
    role, body = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    head = F.concat(F.lit(OPEN), F.replace(escape(role), F.lit("\n"), F.lit(ROLE_BREAK)), F.lit("\n"))
    rows = turns.select("conv_id", "turn", role.alias("role"), F.concat(head, escape(body), F.lit(CLOSE)).alias("piece"), F.length(head).alias("head"))
    rows = rows.withColumn("tokens", tokens(F.col("piece")).cast("bigint"))

    order = Window.partitionBy("conv_id").orderBy("turn", "role", "piece")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = F.first(F.struct("role", "piece", "head", "tokens")).over(so_far)
    rows = rows.withColumns({"first": first, "number": F.row_number().over(order), "end": F.sum("tokens").over(so_far)})
    # the system turn has number 0; a conversation without one begins at 1
    rows = rows.withColumn("number", F.col("number") - F.when(F.col("first.role") == "system", 1).otherwise(0))
    rows = rows.withColumn("stretch", F.floor((F.col("end") - F.col("tokens")) / (STRETCH * budget)))
    # the last turns of a stretch are history for the next one as well
    reached = F.array_distinct(F.array_compact(F.array("stretch", *[F.lead("stretch", k).over(order) for k in range(1, history_turns + 1)])))
    rows = rows.withColumn("reached", reached).withColumn("part", F.explode("reached"))
    turn = F.struct("number", (F.col("part") != F.col("stretch")).alias("known"), "role", "piece", "head", "tokens", "end")
    parts = rows.groupBy("conv_id", "part").agg(F.sort_array(F.collect_list(turn)).alias("all"), F.first("first").alias("first"))
    has_system = F.col("first.role") == "system"
    parts = parts.select(
        "conv_id", "part", F.when(has_system, F.array("first")).otherwise(F.array().cast("array<struct<role:string,piece:string,head:int,tokens:bigint>>")).alias("system"), F.filter("all", lambda t: t.number > 0).alias("turns"),
        (F.lit(budget) - F.when(has_system, F.col("first.tokens")).otherwise(0)).alias("room"))
    # ends[i]: tokens of the conversation up to turn i
    parts = parts.withColumns({"ends": F.transform("turns", lambda t: t.end), "sizes": F.transform("turns", lambda t: t.tokens), "known": F.size(F.filter("turns", lambda t: t.known))})
    before = lambda i: F.get("ends", i) - F.get("sizes", i)

    def begun(start: Column) -> Column:
        """A window from ``start``, and how many turns before it are repeated: few, short, and such that the turn at ``start`` still fits."""
        recent = F.sequence(F.lit(1), F.lit(history_turns)) if history_turns else F.array().cast("array<int>")
        fits = lambda k: (k <= start) & (before(start) - before(start - k) <= history_tokens) & (F.get("ends", start) - before(start - k) <= F.col("room"))
        return F.struct(start.alias("start"), F.size(F.filter(recent, fits)).alias("repeated"))

    def next_start(found: Column, i: Column) -> Column:
        over = F.get("ends", i) - before(found.last.start - found.last.repeated) > F.col("room")
        return F.when(over, F.struct(begun(i).alias("last"), F.concat(found.starts, F.array(begun(i))).alias("starts"))).otherwise(found)

    start = begun(F.col("known"))
    later = F.when(F.size("turns") > F.col("known") + 1, F.sequence(F.col("known") + 1, F.size("turns") - 1)).otherwise(F.array().cast("array<int>"))
    parts = parts.withColumn("starts", F.aggregate(later, F.struct(start.alias("last"), F.array(start).alias("starts")), next_start, lambda found: found.starts))
    # never empty; the inner form would make Spark filter by size first, and work the starts out anew for each turn
    windows = parts.select("conv_id", "system", "turns", "starts", F.posexplode_outer("starts").alias("place", "at"))
    end = F.coalesce(F.get("starts", F.col("place") + 1).start, F.size("turns"))
    shown_from = F.col("at.start") - F.col("at.repeated")
    shown = F.concat("system", F.transform(F.slice("turns", shown_from + 1, end - shown_from), lambda t: F.struct(t.role, t.piece, t.head, t.tokens)))
    number = F.coalesce(F.get("turns", F.col("at.start")).number - 1, F.lit(0))
    repeated = F.when(number > 0, F.size("system")).otherwise(0) + F.col("at.repeated")
    windows = windows.select("conv_id", number.alias("window"), shown.alias("shown"), repeated.alias("n_repeated"), (F.size("system") + F.col("at.repeated")).alias("context"))

    def spans(state: Column, t: Column) -> Column:
        learn = (t.role == "assistant") & (state.i >= F.col("context"))
        span = F.struct((state.at + t.head).alias("start"), (state.at + F.length(t.piece) - len(CLOSE)).alias("end"))
        return F.struct((state.i + 1).alias("i"), (state.at + F.length(t.piece)).alias("at"), F.when(learn, F.concat(state.spans, F.array(span))).otherwise(state.spans).alias("spans"))

    zero = F.lit(0)
    none = F.struct(zero.alias("i"), zero.alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return windows.select("conv_id", "window", F.array_join(F.transform("shown", lambda t: t.piece), "").alias("text"),
                          F.aggregate("shown", none, spans, lambda s: s.spans).alias("loss_spans"), "n_repeated")


def read_back(windows: DataFrame) -> DataFrame:
    """``conv_id, turns, targets, n_chars`` from the texts of ``chat_windows`` alone.

    ``turns`` are all turns in order, as ``role`` and ``text``, each once;
    ``targets`` are the texts under the loss mask.
    """
    pieces = F.slice(F.split("text", CLOSE), F.col("n_repeated") + 1, F.size(F.split("text", CLOSE)) - 1 - F.col("n_repeated"))
    turns = F.transform(pieces, lambda p: F.struct(
        unescape(F.replace(F.substring_index(F.substring(p, len(OPEN) + 1, F.length(p)), "\n", 1), F.lit(ROLE_BREAK), F.lit("\n"))).alias("role"),
        unescape(F.substring(p, F.instr(p, "\n") + 1, F.length(p))).alias("text")))
    targets = F.transform("loss_spans", lambda s: unescape(F.substring(F.col("text"), s.start + 1, s.end - s.start)))
    parts = windows.select("conv_id", F.struct("window", turns.alias("turns"), targets.alias("targets"), F.length("text").cast("bigint").alias("chars")).alias("w"))
    whole = parts.groupBy("conv_id").agg(F.sort_array(F.collect_list("w")).alias("w"), F.sum("w.chars").alias("n_chars"))
    return whole.select("conv_id", F.flatten("w.turns").alias("turns"), F.flatten("w.targets").alias("targets"), "n_chars")


def window_digests(windows: DataFrame) -> DataFrame:
    """Per conversation, counts and SHA-256 digests of what its windows hold, to compare with its source."""
    told = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    learnt = F.array_join("targets", "")
    return read_back(windows).select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length(learnt).cast("bigint").alias("loss_chars"), F.sha2(learnt, 256).alias("loss_sha256"), F.col("n_chars").alias("formatted_chars"))
