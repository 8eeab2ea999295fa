"""Chat transcripts as training windows with a loss mask, in DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    """Break every ``<|`` in a text, so that it can't pass for a control string."""
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<|"), F.lit("&lt;|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&lt;|"), F.lit("<|")), F.lit("&amp;"), F.lit("&"))


def format_windows(turns: DataFrame, budget: int = 2048, history: int = 2) -> DataFrame:
    """One row per conversation: ``conv_id`` and its ``windows``, in order.

    A window holds whole turns and no more than ``budget`` tokens, unless a single turn is
    longer.  Turns count a token per four bytes and four for their markers.  Prefix sums of
    these are cut at every multiple of half the room that the opening system turn leaves;
    a turn across such a cut stays with those before it if they fit, else it begins a
    window.  Repeated are, as far as they fit the window, the opening system turn and up to
    ``history`` earlier turns within a quarter of the budget.  Room is left for the system
    turn in every window, unless it takes over half the budget.  Each window
    has its ``text``, ``repeated`` (how many leading turns are repeats) and ``loss``, the
    spans (``start`` from 1, ``size``) of the assistant texts that are new in it.  NULL texts and roles count as empty; rows of
    equal turn number follow by role and text, and repeated rows stay.
    """
    role = F.coalesce("role", F.lit(""))
    text = F.coalesce("text", F.lit(""))
    head = F.concat(F.lit(START), F.replace(escape(role), F.lit("\n"), F.lit("&#10;")), F.lit("\n"))
    rows = turns.select(
        "conv_id", "turn", role.alias("role"), text.alias("raw"), F.length(head).alias("lead"),
        F.concat(head, escape(text), F.lit(END)).alias("text"),
        (F.octet_length(text) / 4 + 4).cast("long").alias("tokens"))
    talk = Window.partitionBy("conv_id").orderBy("turn", "role", "raw")
    so_far = talk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    opening = F.first(F.when(F.col("role") == "system", F.col("tokens")).otherwise(0)).over(so_far)
    rows = (rows.withColumns({"after": F.sum("tokens").over(so_far), "opening": opening})
            .withColumn("before", F.expr("after - tokens"))
            .withColumn("room", F.expr(f"IF(2 * opening <= {budget}, {budget} - opening, {budget})"))
            .withColumn("cell", F.expr("before div (room div 2)"))
            .withColumn("enters", ~F.lag("cell").over(talk).eqNullSafe(F.col("cell")))
            .withColumn("since", F.last(F.when(F.col("enters"), F.col("before")), ignorenulls=True).over(so_far))
            .withColumn("opens", F.expr("enters OR after - since > room")))
    # The sums grow with every turn, so they also put the gathered turns in order.
    talks = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "before", "after", "opens", "role", "lead", "text"))).alias("turns"))
    talks = talks.withColumn("starts", F.expr("filter(sequence(0, size(turns) - 1), i -> turns[i].opens)"))
    spans = talks.withColumn("spans", F.expr("""transform(starts, (a, k) -> named_struct(
        'at', a, 'new', slice(turns, a + 1, coalesce(get(starts, k + 1), size(turns)) - a)))"""))
    spans = spans.withColumn("spans", F.expr(f"""transform(spans, w -> named_struct(
        'at', w.at, 'new', w.new, 'free', {budget} - element_at(w.new, -1).after + w.new[0].before,
        'system', filter(slice(turns, 1, 1), t -> w.at > 0 AND t.role = 'system'
            AND t.after + element_at(w.new, -1).after - w.new[0].before <= {budget})))"""))
    spans = spans.withColumn("spans", F.expr(f"""transform(spans, w -> named_struct('new', w.new, 'old', concat(w.system,
        transform(filter(sequence(greatest(w.at - {history}, 0), w.at), i -> i < w.at
            AND w.new[0].before - turns[i].before <= least({budget // 4}, w.free - coalesce(get(w.system, 0).after, 0))
            AND NOT (i = 0 AND turns[0].role = 'system')), i -> turns[i]))))"""))
    return spans.select("conv_id", F.expr("""transform(spans, w -> named_struct(
        'text', concat(array_join(w.old.text, ''), array_join(w.new.text, '')),
        'repeated', size(w.old),
        'loss', filter(aggregate(w.new,
            named_struct('at', length(array_join(w.old.text, '')),
                         'spans', CAST(array() AS array<struct<start: int, size: int, role: string>>)),
            (s, t) -> named_struct('at', s.at + length(t.text), 'spans', concat(s.spans, array(named_struct(
                'start', s.at + t.lead + 1, 'size', length(t.text) - t.lead - 11, 'role', t.role)))),
            s -> s.spans), l -> l.role = 'assistant')))""").alias("windows"))


def read_windows(formatted: DataFrame) -> DataFrame:
    """Read ``format_windows`` back: ``conv_id``, ``turns`` (each role, newline, text), ``loss_text``, ``chars``."""
    parts = F.expr(f"""flatten(transform(windows, w -> slice(split(w.text, '<[|]im_end[|]>\\n'), w.repeated + 1,
        greatest(size(split(w.text, '<[|]im_end[|]>\\n')) - 1 - w.repeated, 0))))""")
    turns = F.transform(parts, lambda part: unescape(F.replace(F.substr(part, F.lit(len(START) + 1)),
                                                               F.lit("&#10;"), F.lit("\n"))))
    loss = F.expr("flatten(transform(windows, w -> transform(w.loss, l -> substring(w.text, l.start, l.size))))")
    return formatted.select(
        "conv_id", turns.alias("turns"), unescape(F.array_join(loss, "")).alias("loss_text"),
        F.expr("aggregate(windows, 0L, (n, w) -> n + length(w.text))").alias("chars"))
