"""The assistant's chat log: compaction, upserts, transcripts, memory, results.

The log is append-only: reruns rewrite a (session_id, message_index) key
with a later `created_at`. The message store is the log compacted to the
last write per key. Every operator works on all sessions at once.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType

from pitboss import config
from pitboss.operators.running import running_totals

MESSAGE_COLUMNS = ("session_id", "message_index", "role", "content", "sql_text", "result_json", "created_at")
KEY = ("session_id", "message_index")

# White space stripped around memory text: Unicode white space plus the
# ASCII separators that Python also treats as space.
_SPACE = r"[\s\x{1c}-\x{1f}]"
_STRIP = rf"(?U)^{_SPACE}+|{_SPACE}+$"
_RSTRIP = rf"(?U){_SPACE}+$"
ELLIPSIS = "…"

# A number outside the strings of a JSON text, with what stands before it.
_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'
# Private-use character that marks a number kept as text while the JSON around it is parsed.
_MARK = "\ue000"


def compact_chat_log(log: DataFrame) -> DataFrame:
    """The last write of every (session_id, message_index), all columns unchanged.

    Last write wins by `created_at`; equal times fall back to the greatest
    content, then sql_text, result_json and role (code-point order, NULL
    lowest). Exact repeats collapse. Planned as a window group limit, so each
    task keeps one row per key before the shuffle.
    """
    order = [F.col("created_at").desc_nulls_last()] + [
        F.col(c).desc_nulls_last() for c in ("content", "sql_text", "result_json", "role")
    ]
    w = Window.partitionBy(*KEY).orderBy(*order)
    return (
        log.select(*MESSAGE_COLUMNS)
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def upsert_messages(store: DataFrame, updates: DataFrame, as_of) -> DataFrame:
    """Replace stored messages by updates with the same key, stamped `as_of`.

    Applying the same updates twice gives the same store.
    """
    fresh = updates.select(*MESSAGE_COLUMNS).withColumn("created_at", F.lit(as_of).cast("timestamp"))
    kept = store.select(*MESSAGE_COLUMNS).join(fresh.select(*KEY), list(KEY), "left_anti")
    return kept.unionByName(fresh)


def purge_sessions(log: DataFrame, sessions: DataFrame) -> DataFrame:
    """Every log row whose session is not among `sessions` (a session_id column)."""
    return log.join(sessions.select("session_id").distinct(), "session_id", "left_anti").select(*MESSAGE_COLUMNS)


def session_transcripts(store: DataFrame, sessions: DataFrame | Iterable[str] | None = None) -> DataFrame:
    """Each session's messages in order, with their 1-based position.

    Positions close gaps in message_index. They are a per-session rank
    computed as a distributed prefix count, so one very long session does not
    land in a single task.
    """
    rows = store.select(*MESSAGE_COLUMNS)
    if sessions is not None:
        if isinstance(sessions, DataFrame):
            rows = rows.join(sessions.select("session_id").distinct(), "session_id", "left_semi")
        else:
            rows = rows.where(F.col("session_id").isin(list(sessions)))
    ranked = running_totals(rows, None, None, count="position", key="session_id",
                            order=("message_index", "created_at"))
    return ranked.select("session_id", "position", "message_index", "role", "content", "sql_text", "result_json")


def strip_text(c: Column) -> Column:
    return F.regexp_replace(c, _STRIP, "")


def memory_text(content: Column, limit: int = config.MEMORY_CHARS) -> Column:
    """Stripped text, cut to its first limit-1 characters plus an ellipsis when too long."""
    text = strip_text(F.coalesce(content, F.lit("")))
    cut = F.concat(F.regexp_replace(F.substring(text, 1, limit - 1), _RSTRIP, ""), F.lit(ELLIPSIS))
    return F.when(F.length(text) > limit, cut).otherwise(text)


def _keep_numbers(text: Column) -> Column:
    """JSON with its numbers as marked strings, so that parsing does not rewrite them (12345678.9 as 1.23456789E7)."""
    return F.regexp_replace(text, _NUMBER, f'$1"{_MARK}$2"')


def _as_written(text: Column) -> Column:
    """Parsed text with the marked numbers as they were."""
    return F.regexp_replace(text, f'"{_MARK}([^"]*)"|{_MARK}', "$1")


def result_preview(result_json: Column, rows: int = config.MEMORY_RESULT_ROWS) -> Column:
    """The first `rows` records of a valid, non-empty JSON array, as compact JSON.

    Each record is re-emitted from the parser as it was written (key order and
    values kept); NULL when the text is not a non-empty array.
    """
    records = F.transform(F.from_json(_keep_numbers(result_json), ArrayType(StringType())), _as_written)
    valid = F.try_parse_json(result_json).isNotNull() & (F.json_array_length(result_json) > 0)
    preview = F.concat(F.lit("["), F.array_join(F.slice(records, 1, rows), ","), F.lit("]"))
    return F.when(valid & records.isNotNull(), preview)


def recent_context(store: DataFrame, messages: int = config.MEMORY_MESSAGES,
                   chars: int = config.MEMORY_CHARS, rows: int = config.MEMORY_RESULT_ROWS) -> DataFrame:
    """Per session, the memory text of its last `messages` messages, oldest first.

    The last messages are picked with a window group limit (each task keeps
    at most `messages` rows per session before the shuffle), and only those
    few rows are grouped into one text per session.
    """
    newest = Window.partitionBy("session_id").orderBy(F.col("message_index").desc(), F.col("created_at").desc())
    last = store.withColumn("_back", F.row_number().over(newest)).where(F.col("_back") <= messages)
    text = memory_text(F.col("content"), chars)
    sql = F.col("sql_text")
    preview = result_preview(F.col("result_json"), rows)
    parts = last.select(
        "session_id", "message_index", "created_at",
        F.coalesce(F.upper("role"), F.lit("ASSISTANT")).alias("role"),
        F.when(F.length(text) > 0, F.concat(F.lit("Message: "), text)).alias("message_line"),
        F.when(F.length(sql) > 0, F.concat(F.lit("SQL: "), strip_text(sql))).alias("sql_line"),
        F.when(preview.isNotNull(), F.concat(F.lit("Result rows:\n"), preview)).alias("result_lines"),
    )
    grouped = parts.groupBy("session_id").agg(
        F.array_sort(F.collect_list(F.struct("message_index", "created_at", "role", "message_line",
                                             "sql_line", "result_lines"))).alias("items")
    )

    def block(item: Column, i: Column) -> Column:
        header = F.concat(F.lit("Memory item "), (i + 1).cast("string"), F.lit(" ("), item["role"], F.lit(")"))
        return F.concat_ws("\n", header, item["message_line"], item["sql_line"], item["result_lines"])

    return grouped.select(
        "session_id",
        F.size("items").cast("int").alias("messages"),
        F.array_join(F.transform("items", block), "\n\n").alias("context"),
    )


def unpack_results(store: DataFrame) -> DataFrame:
    """One row per record of each message's JSON result, position from 0.

    Records become maps from key to value text (strings unquoted, numbers and
    booleans as written, null as NULL). NULL, empty and malformed results give
    no rows and no error.
    """
    parsed = F.from_json(_keep_numbers(F.col("result_json")), ArrayType(MapType(StringType(), StringType())))
    records = F.transform(parsed, lambda r: F.transform_values(r, lambda _, value: _as_written(value)))
    valid = F.try_parse_json(F.col("result_json")).isNotNull()
    parsed = store.select("session_id", "message_index", F.when(valid, records).alias("_records"))
    return parsed.select(
        "session_id", "message_index", F.posexplode("_records").alias("position", "record")
    ).select("session_id", "message_index", F.col("position").cast("int").alias("position"), "record")


def pack_results(records: DataFrame, store: DataFrame) -> DataFrame:
    """One JSON array of records per stored message, NULL when it has none."""
    encoded = records.select(*KEY, "position", F.to_json("record").alias("_json"))
    packed = encoded.groupBy(*KEY).agg(
        F.array_sort(F.collect_list(F.struct("position", "_json"))).alias("_items")
    ).select(
        *KEY,
        F.concat(F.lit("["), F.array_join(F.transform("_items", lambda x: x["_json"]), ","), F.lit("]"))
        .alias("result_json"),
    )
    messages = store.select(*KEY).distinct()
    return messages.join(packed, list(KEY), "left").select("session_id", "message_index", "result_json")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

COMPACT_CHAT_LOG_SQL = """SELECT session_id, message_index, role, content, sql_text, result_json, created_at
FROM (SELECT *, row_number() OVER (PARTITION BY session_id, message_index
        ORDER BY created_at DESC NULLS LAST, content DESC NULLS LAST, sql_text DESC NULLS LAST,
                 result_json DESC NULLS LAST, role DESC NULLS LAST) AS rn
      FROM chat_messages) WHERE rn = 1"""

SESSION_TRANSCRIPTS_SQL = f"""WITH store AS ({COMPACT_CHAT_LOG_SQL})
SELECT session_id, CAST(row_number() OVER (PARTITION BY session_id ORDER BY message_index, created_at) AS INTEGER)
  AS position, message_index, role, content, sql_text, result_json
FROM store"""
