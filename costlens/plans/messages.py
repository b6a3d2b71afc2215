"""Chat messages of the report, built as DataFrame rows.

A report day yields a summary message (``seq`` 0) and, when per-project replies
are asked for, one reply per reported project (``seq`` = the project's rank,
``parent_seq`` 0). Blocks are arrays of one wide struct type; ``to_json`` drops
the NULL fields, so each block serialises with only the keys of its kind.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costlens.config import DEFAULT_FALLBACK_TEXT, DEFAULT_LAG_DAYS
from costlens.functions.columns import date_caption, fence, project_heading
from costlens.operators.compare import comparison_exact, report_lines_exact
from costlens.operators.ranking import project_ranking
from costlens.operators.rollup import day_spine, join_null_safe, project_rollup_exact
from costlens.plans.render import project_detail_tables, project_table, sku_table
from costlens.sources.tables import materialize

_TEXT = T.StructType(
    [T.StructField("type", T.StringType()), T.StructField("text", T.StringType()), T.StructField("emoji", T.BooleanType())]
)
_ELEMENT = T.StructType([T.StructField("type", T.StringType()), T.StructField("text", T.StringType())])


def _block(kind: str, text: Column | None = None, text_type: str = "mrkdwn", emoji: bool | None = None,
           elements: Column | None = None) -> Column:
    text_struct = (
        F.struct(F.lit(text_type).alias("type"), text.alias("text"), F.lit(emoji).cast("boolean").alias("emoji"))
        if text is not None
        else F.lit(None).cast(_TEXT)
    )
    return F.struct(
        F.lit(kind).alias("type"),
        text_struct.alias("text"),
        (elements if elements is not None else F.lit(None).cast(T.ArrayType(_ELEMENT))).alias("elements"),
    )


def context_block(caption: Column) -> Column:
    return _block("context", elements=F.array(F.struct(F.lit("mrkdwn").alias("type"), caption.alias("text"))))


def section_block(text: Column) -> Column:
    return _block("section", text=text)


def header_block(text: Column) -> Column:
    return _block("header", text=text, text_type="plain_text", emoji=True)


def report_inputs(
    items: DataFrame, first_run: dt.date, last_run: dt.date, lag_days: int = DEFAULT_LAG_DAYS,
    run_dates: DataFrame | None = None, shared: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Report lines and the report-day spine for a range of run dates.

    With ``run_dates`` (a DataFrame of ``run_date``) only those dates are reported.
    The lines are materialised once (see ``materialize``), since every table and
    message of the report is built from them, unless they are not ``shared``
    but read by one result only.
    """
    first_day = first_run - dt.timedelta(days=lag_days)
    last_day = last_run - dt.timedelta(days=lag_days)
    if run_dates is None:
        days = day_spine(items.sparkSession, first_day, last_day)
    else:
        days = run_dates.select(F.date_sub("run_date", lag_days).alias("report_date")).distinct()
    chosen = days if run_dates is not None else None
    lines = report_lines_exact(comparison_exact(items, first_day, last_day, report_days=chosen, lag_days=lag_days))
    return materialize(lines) if shared else lines, days


def history_inputs(items: DataFrame, lag_days: int = DEFAULT_LAG_DAYS, shared: bool = True) -> tuple[DataFrame, DataFrame]:
    """Report lines and report days for every usage day of the table.

    The comparison of the whole history is materialised once if it is ``shared``
    by several results; the report days
    run from its first to its last day (every usage day of the table), taken
    from it inside the plan rather than by a separate pass over the table.
    """
    cmp = comparison_exact(items, None, None, lag_days=lag_days)
    cmp = materialize(cmp) if shared else cmp
    days = cmp.agg(F.min("report_date").alias("lo"), F.max("report_date").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("report_date")
    )
    return report_lines_exact(cmp), days


def summary_blocks(lines: DataFrame, days: DataFrame) -> DataFrame:
    """Per report day: summary blocks without and with the project table."""
    skus = sku_table(lines, days).withColumnRenamed("text", "sku_text")
    projects = project_table(lines, days).withColumnRenamed("text", "project_text")
    both = skus.join(projects, "report_date", "full")
    caption = context_block(date_caption("report_date"))
    sku_section = section_block(fence(F.col("sku_text")))
    project_section = section_block(fence(F.col("project_text")))
    return both.select(
        "report_date",
        F.array(caption, sku_section).alias("blocks_plain"),
        F.array(caption, sku_section, project_section).alias("blocks_breakdown"),
    )


def summary_message(lines: DataFrame, days: DataFrame, project_breakdown: bool = False) -> DataFrame:
    """Per report day, the summary message's blocks (array of structs)."""
    blocks = summary_blocks(lines, days)
    return blocks.select("report_date", F.col("blocks_breakdown" if project_breakdown else "blocks_plain").alias("blocks"))


def thread_messages(lines: DataFrame) -> DataFrame:
    """Per report day, one reply per reported project, costliest first, linked to the summary."""
    ranks = project_ranking(project_rollup_exact(lines)).select("report_date", "project_id", "rank")
    tables = project_detail_tables(lines)
    joined = join_null_safe(ranks, tables, ["report_date", "project_id"])
    return joined.select(
        "report_date",
        "project_id",
        F.col("rank").alias("seq"),
        F.lit(0).cast("long").alias("parent_seq"),
        F.array(header_block(project_heading("project_id")), section_block(fence(F.col("text")))).alias("blocks"),
    )


def message_envelope(messages: DataFrame, channel: str | Column, fallback_text: str = DEFAULT_FALLBACK_TEXT) -> DataFrame:
    """Wrap each message's blocks into the chat payload: channel, blocks and fallback text.

    The parent link stays in ``parent_seq``; posting code resolves it to the
    summary's message id.
    """
    ch = F.lit(channel) if isinstance(channel, str) else channel
    return messages.select(
        "report_date",
        "seq",
        "parent_seq",
        ch.alias("channel"),
        F.to_json(F.struct(ch.alias("channel"), F.col("blocks"), F.lit(fallback_text).alias("text"))).alias("payload"),
    )


def report_messages(
    lines: DataFrame,
    days: DataFrame,
    channel: str,
    fallback_text: str = DEFAULT_FALLBACK_TEXT,
    project_breakdown: bool = False,
    thread_details: bool = False,
) -> DataFrame:
    """Every message of every report day: the summary, then replies if enabled."""
    summary = summary_message(lines, days, project_breakdown).select(
        "report_date", F.lit(0).cast("long").alias("seq"), F.lit(None).cast("long").alias("parent_seq"), "blocks"
    )
    messages = summary
    if thread_details:
        messages = messages.unionByName(thread_messages(lines).drop("project_id"))
    return message_envelope(messages, channel, fallback_text)


def cost_report_backfill(
    items: DataFrame,
    first_run: dt.date,
    last_run: dt.date,
    channel: str,
    fallback_text: str = DEFAULT_FALLBACK_TEXT,
    project_breakdown: bool = False,
    thread_details: bool = False,
    lag_days: int = DEFAULT_LAG_DAYS,
) -> DataFrame:
    """The report messages of every run date in a range, computed in one job."""
    lines, days = report_inputs(items, first_run, last_run, lag_days)
    return report_messages(lines, days, channel, fallback_text, project_breakdown, thread_details)


def posted_report_messages(
    billing_items: DataFrame,
    first_run: dt.date,
    last_run: dt.date,
    channel: str,
    fallback_text: str = DEFAULT_FALLBACK_TEXT,
    project_breakdown: bool = False,
    thread_details: bool = False,
    lag_days: int = DEFAULT_LAG_DAYS,
) -> DataFrame:
    """The messages each scheduled run in a range would have posted, from rows exported before it fired.

    ``billing_items`` is the flattened billing table with ``export_time`` kept.
    Set beside ``cost_report_backfill`` (the same reports over the table as it
    stands now), it shows what readers were told at the time.
    """
    first_day = first_run - dt.timedelta(days=lag_days)
    last_day = last_run - dt.timedelta(days=lag_days)
    days = day_spine(billing_items.sparkSession, first_day, last_day)
    seen = comparison_exact(billing_items, first_day, last_day, as_of_run=True, lag_days=lag_days)
    lines = materialize(report_lines_exact(seen))
    return report_messages(lines, days, channel, fallback_text, project_breakdown, thread_details)


def request_messages(
    requests: DataFrame,
    items: DataFrame,
    fallback_text: str = DEFAULT_FALLBACK_TEXT,
    lag_days: int = DEFAULT_LAG_DAYS,
) -> DataFrame:
    """Report messages for every request row, after collapsing reruns.

    A request's channel is ``channel_id`` without surrounding white space; empty
    or NULL channels are skipped; a NULL ``project_breakdown`` means off. Of the
    requests with the same run date and channel only the latest (then the
    largest id) counts. The report content depends only on the run date, so each
    distinct run date is computed once and joined to its requests.
    """
    from pyspark.sql import Window

    reqs = (
        requests.select(
            "request_id",
            "run_date",
            F.regexp_replace("channel_id", r"^[\s\p{Z}]+|[\s\p{Z}]+$", "").alias("channel"),
            F.coalesce(F.col("project_breakdown"), F.lit(False)).alias("project_breakdown"),
            F.coalesce(F.col("thread_details"), F.lit(False)).alias("thread_details"),
            "requested_at",
        )
        .where(F.col("channel").isNotNull() & (F.col("channel") != ""))
        .withColumn(
            "_n",
            F.row_number().over(
                Window.partitionBy("run_date", "channel").orderBy(F.col("requested_at").desc(), F.col("request_id").desc())
            ),
        )
        .where(F.col("_n") == 1)
        .drop("_n")
        .withColumn("report_date", F.date_sub("run_date", lag_days))
    )
    bounds = reqs.agg(F.min("run_date").alias("lo"), F.max("run_date").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        schema = "request_id bigint, report_date date, seq bigint, parent_seq bigint, channel string, payload string"
        return items.sparkSession.createDataFrame([], schema)
    lines, days = report_inputs(items, bounds["lo"], bounds["hi"], lag_days, run_dates=reqs.select("run_date"))
    summaries = summary_blocks(lines, days)
    heads = reqs.join(summaries, "report_date", "left").select(
        "request_id",
        "report_date",
        F.lit(0).cast("long").alias("seq"),
        F.lit(None).cast("long").alias("parent_seq"),
        "channel",
        F.when(F.col("project_breakdown"), F.col("blocks_breakdown")).otherwise(F.col("blocks_plain")).alias("blocks"),
    )
    replies = (
        reqs.where("thread_details")
        .join(thread_messages(lines).drop("project_id"), "report_date")
        .select("request_id", "report_date", "seq", "parent_seq", "channel", "blocks")
    )
    rows = heads.unionByName(replies)
    return rows.select(
        "request_id",
        "report_date",
        "seq",
        "parent_seq",
        "channel",
        F.to_json(F.struct(F.col("channel"), F.col("blocks"), F.lit(fallback_text).alias("text"))).alias("payload"),
    )


def blocks_json(df: DataFrame) -> DataFrame:
    """Blocks serialised to a JSON array string."""
    return df.withColumn("blocks", F.to_json("blocks"))


__all__ = [
    "SparkSession",
    "blocks_json",
    "context_block",
    "cost_report_backfill",
    "header_block",
    "message_envelope",
    "posted_report_messages",
    "report_inputs",
    "report_messages",
    "request_messages",
    "section_block",
    "summary_blocks",
    "summary_message",
    "thread_messages",
]
