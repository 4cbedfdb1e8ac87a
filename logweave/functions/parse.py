"""The lenient Common Log Format parser, as Spark column expressions.

The parser does not match the whole line against a strict pattern. It looks
for delimiters:

* host is the text before the first space;
* the time is the text between the first ``[`` and the first ``]``;
* the request is the text between the first two double quotes, split on
  single spaces after trailing spaces are dropped: method and resource are
  its first two tokens (the resource may be empty);
* the tail after the request holds ``<x> <status> <bytes>``, where the bytes
  field runs to the end of the line.

A line is corrupt at the first of these checks that fails, in this order:
``no_host``, ``no_timestamp``, ``no_request``, ``short_request``,
``short_tail`` and ``bad_timestamp``. A status or byte field that is not an
optionally signed ASCII integer fitting its type reads as 0 and the line
stays valid.

Everything is built from ``instr``/``substring`` style built-ins, so the
parse runs inside whole-stage code generation with no Python in the plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.sources.tables import strip_trailing_cr

# Reason codes, in the order the checks are made.
ERROR_REASONS = ["no_host", "no_timestamp", "no_request", "short_request", "short_tail", "bad_timestamp"]

# Time layout inside the brackets; the month must be an English title-case abbreviation.
TIME_LAYOUT = "dd/MMM/yyyy:HH:mm:ss Z"
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# What follows the status in the combined format: byte count, quoted referrer and quoted agent, up to the end of the line.
COMBINED_TAIL = r'(?s)^([^ ]+) "[^"]*" "(.*)"\z'

# An optionally signed run of ASCII digits and nothing else.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"

PARSED_COLUMNS = ["host", "ts", "method", "resource", "status", "bytes"]


def _integer_or_zero(text: Column, kind: str) -> Column:
    return F.when(text.rlike(INTEGER_TEXT), F.coalesce(text.try_cast(kind), F.lit(0).cast(kind))).otherwise(
        F.lit(0).cast(kind)
    )


def _pieces(df: DataFrame, line: Column) -> DataFrame:
    """Add the delimiter positions and raw fields as ``_p_*`` helper columns."""
    e = F.expr
    return (
        df.withColumn("_p_line", strip_trailing_cr(line))
        .withColumns(
            {
                "_p_sp": e("instr(_p_line, ' ')"),
                "_p_ob": e("instr(_p_line, '[')"),
                "_p_cb": e("instr(_p_line, ']')"),
                "_p_q1": e("instr(_p_line, '\"')"),
            }
        )
        .withColumn("_p_after_q1", e("substring(_p_line, _p_q1 + 1)"))
        .withColumn("_p_q2", e("instr(_p_after_q1, '\"')"))
        .withColumns(
            {
                "_p_request": e("rtrim(substring(_p_after_q1, 1, _p_q2 - 1))"),
                "_p_tail": e("substring(_p_after_q1, _p_q2 + 1)"),
                "_p_time": e("substring(_p_line, _p_ob + 1, _p_cb - _p_ob - 1)"),
            }
        )
        .withColumns(
            {
                "_p_rsp": e("instr(_p_request, ' ')"),
                "_p_tsp": e("instr(_p_tail, ' ')"),
            }
        )
        .withColumn("_p_fields", e("substring(_p_tail, _p_tsp + 1)"))
        .withColumn("_p_fsp", e("instr(_p_fields, ' ')"))
        .withColumns(
            {
                "_p_status": e("substring(_p_fields, 1, _p_fsp - 1)"),
                "_p_bytes": e("substring(_p_fields, _p_fsp + 1)"),
                "_p_ts": F.when(
                    F.substring("_p_time", 4, 3).isin(MONTHS),
                    F.try_to_timestamp(F.col("_p_time"), F.lit(TIME_LAYOUT)),
                ),
            }
        )
    )


def _error() -> Column:
    c = F.col
    return (
        F.when(c("_p_line").isNull() | (c("_p_sp") == 0), "no_host")
        .when((c("_p_ob") == 0) | (c("_p_cb") == 0) | (c("_p_cb") < c("_p_ob")), "no_timestamp")
        .when((c("_p_q1") == 0) | (c("_p_q2") == 0), "no_request")
        .when(c("_p_rsp") == 0, "short_request")
        .when((c("_p_tsp") > 0) & ((c("_p_fsp") == 0) | (c("_p_bytes") == "")), "short_tail")
        .when(c("_p_ts").isNull(), "bad_timestamp")
    )


def classify_lines(df: DataFrame, line: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Parse every line and say whether it is valid.

    Returns ``keep`` (default: every input column except ``line``) plus
    ``line`` (the text minus one trailing carriage return), ``host``, ``ts``,
    ``method``, ``resource``, ``status``, ``bytes``, ``legacy_bytes``,
    ``offset``, ``agent``, ``agent_bytes`` and ``error``. ``error`` is null for
    valid lines; for corrupt lines the parsed columns are null. ``agent`` is
    null where a line names none, and ``agent_bytes`` is the byte count that
    stands before the referrer, or ``bytes`` where there is no agent.
    """
    keep = [name for name in df.columns if name != line] if keep is None else keep
    c = F.col
    has_tail = c("_p_tsp") > 0
    legacy_text = F.expr("substring(_p_bytes, 1, length(_p_bytes) - 1)")
    combined = has_tail & c("_p_bytes").rlike(COMBINED_TAIL)
    plain_bytes = F.when(has_tail, _integer_or_zero(c("_p_bytes"), "bigint")).otherwise(F.lit(0).cast("bigint"))
    parsed = {
        "host": F.expr("substring(_p_line, 1, _p_sp - 1)"),
        "ts": c("_p_ts"),
        "method": F.substring_index(c("_p_request"), " ", 1),
        "resource": F.substring_index(F.expr("substring(_p_request, _p_rsp + 1)"), " ", 1),
        "status": F.when(has_tail, _integer_or_zero(c("_p_status"), "int")).otherwise(F.lit(0)),
        "bytes": plain_bytes,
        "legacy_bytes": F.when(has_tail, _integer_or_zero(legacy_text, "int")).otherwise(F.lit(0)),
        "offset": F.substring(c("_p_time"), -5, 5),
        "agent": F.when(combined, F.regexp_extract("_p_bytes", COMBINED_TAIL, 2)),
        "agent_bytes": F.when(combined, _integer_or_zero(F.substring_index("_p_bytes", " ", 1), "bigint")).otherwise(plain_bytes),
    }
    # The parse is a chain of positions, each found in the text the previous
    # one cut. A filter on ``error`` would be pushed below the chain and
    # rewritten into one nested expression that repeats every earlier step;
    # emitting ``error`` from a generator keeps such filters above it. The
    # parsed columns stay plain projections, so unused ones are pruned.
    staged = _pieces(df, F.col(line)).select("*", F.inline(F.array(F.struct(_error().alias("error")))))
    valid = c("error").isNull()
    return staged.select(
        *keep,
        c("_p_line").alias("line"),
        *[F.when(valid, expr).alias(name) for name, expr in parsed.items()],
        "error",
    )
