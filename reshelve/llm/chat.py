"""Format conversations as length-limited training windows, using only built-in Spark functions.

Prefix sums of token counts assign each turn to a fixed-width bucket (`cell`), so windows are built
without iterating over a conversation. A window contains the system turn, some overlapping history
and the turns of one cell. The loss mask covers only assistant turns not seen in an earlier window.
No task holds more of a conversation than one prefix-sum block or one cell.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reshelve.operators.running import OrderedGroups
from reshelve.session import materialize

BEGIN = "<s>"
MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANS]", "</s>"),
}
# Turns with any other role are formatted as [ROLE]name[/ROLE]text[END].
OTHER_MARKERS = ("[ROLE]", "[/ROLE]", "[END]")
CONTROL_STRINGS = (
    BEGIN,
    *(marker for pair in MARKERS.values() for marker in pair),
    *OTHER_MARKERS,
)

# Text prefix length used to order rows with the same turn number; a hash breaks remaining ties.
TIE_BREAK_CHARS = 64


def escape(text: Column) -> Column:
    r"""Add a backslash after the first character of control strings: `</s>` becomes `<\/s>`.

    Already escaped control strings get an extra backslash, so the escaping is reversible.
    """
    return F.regexp_replace(text, _control_string_pattern(""), r"$1$2\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _control_string_pattern(r"\\"), "$1$2")


def estimated_tokens(text: Column) -> Column:
    """Estimate the token count at one token per three bytes, an overestimate for most prose."""
    return F.ceil(F.octet_length(text) / 3)


def format_conversations(
    turns: DataFrame,
    budget: int = 2048,
    history: int = 256,
    count_tokens: Callable[[Column], Column] = estimated_tokens,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` as windows of at most `budget` tokens.

    Each window repeats the system turn, if the conversation begins with one, and up to `history`
    tokens of complete turns. Each marker counts as one token. Returns one row per window with:

    - `conv_id`, and `token_offset`, which orders the windows of a conversation;
    - `text`, `n_tokens`, and `n_repeated`, the number of leading context-only turns;
    - `loss_spans`, the zero-based `start` and `length` of each target text, in code points;
    - `over_budget`: turns are never truncated, so an oversized turn gets its own window.

    Null roles and texts are treated as empty, null turn numbers sort last, and rows with a null
    `conv_id` form one conversation. Rows with duplicate turn numbers are all kept, ordered by role
    and text prefix. Other columns are ignored, and empty input produces no windows.
    """
    if budget < 2 or history < 0:
        raise ValueError(
            "the budget must be at least 2 and the history must not be negative"
        )
    assigned = materialize(
        _assign_turns_to_cells(turns, budget, history, count_tokens), "turns"
    )
    windows = _split_into_windows(_group_turns_by_cell(assigned))
    is_new_turn = "turn.start >= token_offset"
    return windows.selectExpr(
        "conversation.conv_id",
        "token_offset",
        f"'{BEGIN}' || array_join(turns.written, '') AS text",
        "aggregate(turns.n_tokens, 1L, (total, n) -> total + n) AS n_tokens",
        f"size(filter(turns, turn -> NOT {is_new_turn})) AS n_repeated",
        f"{_loss_spans_sql(is_new_turn)} AS loss_spans",
    ).withColumn("over_budget", F.col("n_tokens") > budget)


def parse_turns(text: Column) -> Column:
    """Parse a window's text into an array of structs with `role` and `text` fields."""
    role_opening, role_closing, _ = map(re.escape, OTHER_MARKERS)
    all_markers = [*MARKERS.values(), OTHER_MARKERS]
    turn_pattern = "|".join(
        f"{re.escape(m[0])}.*?{re.escape(m[-1])}" for m in all_markers
    )
    other_role_pattern = (
        f"(?s){role_opening}(.*){role_closing}(.*){re.escape(OTHER_MARKERS[-1])}"
    )

    def build_turn(role: Column, escaped: Column) -> Column:
        return F.struct(role.alias("role"), unescape(escaped).alias("text"))

    def parse_turn(formatted: Column) -> Column:
        name, body = (
            F.regexp_extract(formatted, other_role_pattern, group) for group in (1, 2)
        )
        parsed = build_turn(unescape(name), body)
        for role, (opening, closing) in MARKERS.items():
            length = F.length(formatted) - len(opening + closing)
            body = F.substring(formatted, len(opening) + 1, length)
            parsed = F.when(
                formatted.startswith(opening), build_turn(F.lit(role), body)
            ).otherwise(parsed)
        return parsed

    return F.transform(
        F.regexp_extract_all(text, F.lit(f"(?s){turn_pattern}"), 0), parse_turn
    )


def audit_windows(windows: DataFrame) -> DataFrame:
    """Parse windows and compute checksums of each conversation's turns and training targets.

    Returns `conv_id`, `n_turns`, `turns_sha256` (of role, newline, text, newline per turn),
    `loss_chars` and `loss_sha256` (of the unescaped text in the loss spans), `formatted_chars` and
    `n_windows`. SHA-256 cannot be combined from partial hashes, so unlike formatting, this check
    requires each conversation to fit in a single row.
    """
    text = F.col("text")
    new_turns = F.filter(
        parse_turns(text), lambda _, index: index >= F.col("n_repeated")
    )
    lines = F.transform(
        new_turns, lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    targets = F.transform(
        "loss_spans",
        lambda span: unescape(F.substring(text, span["start"] + 1, span["length"])),
    )
    parsed_window = F.struct(
        "token_offset", lines.alias("lines"), targets.alias("targets")
    )
    return (
        windows.select(
            "conv_id", F.length(text).alias("n_chars"), parsed_window.alias("window")
        )
        .groupBy("conv_id")
        .agg(
            F.sort_array(F.collect_list("window")).alias("windows"),
            F.sum("n_chars").alias("formatted_chars"),
        )
        .withColumn("loss", F.expr("array_join(flatten(windows.targets), '')"))
        .selectExpr(
            "conv_id",
            "bigint(size(flatten(windows.lines))) AS n_turns",
            "sha2(array_join(flatten(windows.lines), ''), 256) AS turns_sha256",
            "bigint(length(loss)) AS loss_chars",
            "sha2(loss, 256) AS loss_sha256",
            "formatted_chars",
            "bigint(size(windows)) AS n_windows",
        )
    )


def _control_string_pattern(escape_pattern: str) -> str:
    """Match a control string's first character and `escape_pattern`, allowing more backslashes."""

    def build_pattern(first: str) -> str:
        suffixes = "|".join(
            re.escape(marker[1:]) for marker in CONTROL_STRINGS if marker[0] == first
        )
        return rf"({re.escape(first)}){escape_pattern}(?=\\*+(?:{suffixes}))"

    return f"{build_pattern('<')}|{build_pattern('[')}"


def _assign_turns_to_cells(
    turns: DataFrame,
    budget: int,
    history: int,
    count_tokens: Callable[[Column], Column],
) -> DataFrame:
    """Format each turn and compute its token offset (`start`) and bucket (`cell`)."""
    role, text = F.col("role"), F.col("text")
    marker_tokens = F.when(role.isin(*MARKERS), 2).otherwise(3 + count_tokens(role))
    with_token_counts = turns.selectExpr(
        "struct(conv_id) AS conversation",
        "struct(turn IS NULL AS last, turn) AS number",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    ).withColumns(
        {
            "opening": F.left(text, F.lit(TIE_BREAK_CHARS)),
            "hash": F.xxhash64(text),
            "n_tokens": (count_tokens(text) + marker_tokens).cast("bigint"),
        }
    )
    is_system = F.expr("start = 0 AND role = 'system'")
    system_tokens = F.when(is_system, F.col("n_tokens"))
    with_offsets = (
        OrderedGroups.of(
            with_token_counts, ["conversation"], ["number", "role", "opening", "hash"]
        )
        .sum_before("start", F.col("n_tokens"))
        .max_before("system_tokens", system_tokens)
        .rows()
        .withColumn(
            "system_tokens", F.coalesce("system_tokens", system_tokens, F.lit(0))
        )
    )
    # Don't count a system turn that exhausts the budget, or it would be duplicated for every turn.
    capacity = budget - 1 - F.col("system_tokens")
    return (
        with_offsets.withColumn(
            "room", F.when(capacity > 0, capacity).otherwise(budget)
        )
        .withColumn("history", F.expr(f"least({history}, room DIV 2)"))
        # The first cell needs no history, so it can use the full capacity.
        .withColumn("on_grid", F.expr("start - system_tokens - history"))
        .withColumn("cell", F.expr("greatest(on_grid, 0) DIV (room - history)"))
        .select(
            *("conversation", "room", "history", "cell"),
            F.struct(
                "start",
                "n_tokens",
                is_system.alias("is_system"),
                "cell",
                _format_turn(role, text),
            ).alias("turn"),
            F.expr("on_grid + history >= (cell + 1) * (room - history)").alias(
                "is_history"
            ),
        )
    )


def _format_turn(role: Column, text: Column) -> Column:
    role_opening, role_closing, closing = map(F.lit, OTHER_MARKERS)
    opening = F.concat(role_opening, escape(role), role_closing)
    for name, markers in MARKERS.items():
        opening = F.when(role == name, markers[0]).otherwise(opening)
        closing = F.when(role == name, markers[1]).otherwise(closing)
    return F.concat(opening, escape(text), closing).alias("written")


def _group_turns_by_cell(turns: DataFrame) -> DataFrame:
    """Collect each cell's turns, along with the previous cell's last turns and the system turn."""
    group_cols = ["conversation", "room", "history", "cell"]
    history_turns = turns.where("is_history AND NOT turn.is_system")
    system_turns = turns.where("turn.is_system").select("conversation", "turn")
    later_cells = turns.where("cell > 0").select(*group_cols).distinct()
    return (
        turns.select(*group_cols, "turn")
        .unionByName(
            history_turns.withColumn("cell", F.col("cell") + 1).select(
                *group_cols, "turn"
            )
        )
        .unionByName(later_cells.join(system_turns, "conversation"))
        .groupBy(*group_cols)
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    )


def _split_into_windows(cells: DataFrame) -> DataFrame:
    """Emit one window per cell, or two if the cell's last turn would exceed the token budget."""
    cell_turns = "filter(turns, turn -> turn.cell = cell)"
    return (
        cells.selectExpr(
            "*",
            f"array_min({cell_turns}.start) AS first",
            f"array_min(filter({cell_turns}, turn -> NOT turn.is_system).start) AS body",
            "array_max(turns.start) AS last",
            "array_max(transform(turns, turn -> turn.start + turn.n_tokens)) AS end",
        )
        .where("first IS NOT NULL")
        .selectExpr(
            "*",
            """inline(if(
                end - body > room AND body < last,
                array(struct(first AS token_offset, last AS stop),
                      struct(last AS token_offset, end AS stop)),
                array(struct(first AS token_offset, end AS stop))))""",
        )
        .selectExpr(
            "conversation",
            "token_offset",
            """filter(turns, turn -> turn.is_system OR turn.start < stop AND turn.start >=
                least(token_offset, greatest(token_offset - history, stop - room))) AS turns""",
        )
    )


def _loss_spans_sql(is_new_turn: str) -> str:
    opening, closing = MARKERS["assistant"]
    span = f"""named_struct('start', seen.n_chars + {len(opening)},
                            'length', length(turn.written) - {len(opening + closing)})"""
    return f"""aggregate(
        turns,
        named_struct('n_chars', {len(BEGIN)},
                     'spans', CAST(array() AS array<struct<start: int, length: int>>)),
        (seen, turn) -> named_struct(
            'n_chars', seen.n_chars + length(turn.written),
            'spans', if({is_new_turn} AND startswith(turn.written, '{opening}'),
                        array_append(seen.spans, {span}), seen.spans)),
        seen -> seen.spans)"""
