"""Turn conversations into training examples, one for each assistant turn.

A turn is written as `<s>role`, a line break, the text and `</s>`. Where a text
holds one of the control strings, a backslash inside it keeps it from being
read as one; taking one backslash out again restores the text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START, TURN_END, LINE_BREAK = "<s>", "</s>", "<n>"
ANSWERING_ROLE = "assistant"
DIGEST_KEY = ("conv_id", "n_turns", "turns_sha256", "formatted_chars")
# What follows the first bracket of the control strings <s> </s> <n> [INST] [/INST] <<SYS>> <</SYS>>.
CONTROL_TAIL = r"(/?(?:s>|n>|INST\]|SYS>>))"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[]\\*){CONTROL_TAIL}", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[]\\*)\\{CONTROL_TAIL}", "$1$2")


def _header(role: Column) -> Column:
    return F.concat(F.lit(TURN_START), F.replace(escape(role), F.lit("\n"), F.lit(LINE_BREAK)), F.lit("\n"))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """(conv_id, text, examples) for each conversation of (conv_id, turn, role, text).

    text: all turns, formatted. examples: for each assistant turn its place and
    where its own words begin and end in the text (characters from 0): only they
    are to be learned. `training_examples` writes the examples out.

    Turns are ordered by turn, then role and text; null comes first and null
    roles and texts count as empty. Repeated rows stay. A conversation without
    an assistant turn has no examples. Other columns are ignored. A conversation
    is one row of the result and so has to fit into a task.
    """
    turns = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("body"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "body")
    before = F.coalesce(F.sum(F.char_length("piece")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    pieces = (turns.withColumn("header", _header(F.col("role"))).withColumn("piece", F.concat("header", escape(F.col("body")), F.lit(TURN_END)))
              .withColumn("place", F.row_number().over(order) - 1).withColumn("loss_start", (before + F.char_length("header")).cast("int"))
              .withColumn("loss_end", (before + F.char_length("piece") - len(TURN_END)).cast("int")))
    example = F.when(F.col("role") == ANSWERING_ROLE, F.struct("place", "loss_start", "loss_end"))
    grouped = pieces.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("place", "piece"))).alias("pieces"),
                                            F.sort_array(F.collect_list(example)).alias("examples"))
    return grouped.select("conv_id", F.array_join("pieces.piece", "").alias("text"), "examples")


def _each_example(formatted: DataFrame) -> DataFrame:
    """One row for each example; a conversation without any has one row whose place is null."""
    each = formatted.withColumn("example", F.explode_outer("examples"))
    kept = [c for c in formatted.columns if c not in ("text", "examples")]
    return each.select(*kept, "example.place", F.substring("text", F.lit(1), F.col("example").loss_end + len(TURN_END)).alias("text"),
                       "example.loss_start", "example.loss_end")


def training_examples(formatted: DataFrame) -> DataFrame:
    """One row for each example: conv_id, place, text (of all turns up to it), loss_start, loss_end."""
    return _each_example(formatted.select("conv_id", "text", "examples")).where("place is not null")


def read_turns(text: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    pieces = F.filter(F.split(text, TURN_END), lambda p: p != "")
    body = lambda p: F.substring(p, F.instr(p, "\n") + 1, F.char_length(p))
    role = lambda p: F.replace(F.substring(F.substring_index(p, "\n", 1), F.lit(len(TURN_START) + 1), F.char_length(p)),
                               F.lit(LINE_BREAK), F.lit("\n"))
    return F.transform(pieces, lambda p: F.struct(unescape(role(p)).alias("role"), unescape(body(p)).alias("text")))


def format_digest(formatted: DataFrame) -> DataFrame:
    """Lengths and SHA-256 digests of what a reader of the formatted conversations gets back.

    turns_sha256 covers role and text of every turn, each followed by a line
    break; loss_sha256 covers the words to be learned, taken from each training
    example in order.
    """
    joined = F.array_join(F.transform(read_turns(F.col("text")), lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    whole = formatted.select("conv_id", F.size(read_turns(F.col("text"))).cast("bigint").alias("n_turns"), F.sha2(joined, 256).alias("turns_sha256"),
                             F.char_length("text").cast("bigint").alias("formatted_chars"), "text", "examples")
    own = unescape(F.substring(F.col("text"), F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    # Examples stay in the task of their conversation, so only the words to be learned are brought together.
    grouped = _each_example(whole).select(*DIGEST_KEY, "place", own.alias("own"), F.char_length("text").cast("bigint").alias("chars")).groupBy(
        *DIGEST_KEY).agg(F.array_join(F.sort_array(F.collect_list(F.struct("place", "own"))).own, "").alias("learned"),
                         F.count("place").alias("n_examples"), F.coalesce(F.sum("chars"), F.lit(0)).alias("example_chars"))
    return grouped.select("conv_id", "n_turns", "turns_sha256", F.char_length("learned").cast("bigint").alias("loss_chars"),
                          F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars", "n_examples", "example_chars")
