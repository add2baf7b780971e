"""Repair conversation structure with minimum-cost edits and record an audit trail.

Turns are sorted and validated in the JVM, then grouped into *parts* of bounded length; nearly every
conversation fits in one part. Only the distinct part signatures are sent to Python, where
:mod:`lotwise.llm.repair_graph` solves them, so conversations with the same signature share a search.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched, groupby, tee
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    expr,
    flatten,
    get,
    left,
    length,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    reverse,
    right,
    row_number,
    rtrim,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    upper,
    when,
    zeroifnull,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotwise.llm.repair_graph import (
    AFTER_USER,
    CLOSED,
    MUST_DELETE,
    OPEN,
    EditCosts,
    choose_part_plans,
    solve_signatures,
)
from lotwise.operators.groups import GroupSpec, join_lookup, split_by_group_size
from lotwise.operators.ordering import number_rows
from lotwise.runtime import materialize

FAULTS = ("blank", "duplicate", "truncated")
PART_TURNS = 1024

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_PLANS_SCHEMA = (
    "plans array<struct<entry: int, audit: string, exit: int, cost: bigint>>"
)
_BATCH_ROWS = 1000


@dataclass(frozen=True)
class RepairResult:
    """The repaired conversations.

    ``parts`` has one row per ``conv_id`` and ``part``, with ``n_parts`` and the ``repaired`` turns.
    """

    parts: DataFrame

    def turns(self) -> DataFrame:
        """Return one row per repaired turn; ``part`` and ``place`` define the turn order.

        ``edit`` is K, R or I. An inserted turn has an empty ``text`` and a null ``turn``.
        """
        exploded = self.parts.select(
            "conv_id", "part", posexplode("repaired").alias("place", "row")
        )
        return exploded.select("conv_id", "part", "place", "row.*")

    def report(self) -> DataFrame:
        """Return one row per conversation with its fault counts, repair ``cost`` and ``audit``.

        ``gaps`` counts missing turn numbers. ``illegal`` counts role transitions other than system
        to user, user to assistant, and assistant to user. ``audit`` has one letter per edit.
        """
        summary = struct("part", "audit", "initials", "outer_turns")
        merged = self.parts.groupBy("conv_id").agg(
            *(F.sum(name).alias(name) for name in (*FAULTS, "cost", "n_inner_turns")),
            array_sort(collect_list(summary)).alias("parts"),
        )
        bounds = array_distinct(flatten("parts.outer_turns"))
        gaps = (
            array_max(bounds)
            - array_min(bounds)
            + 1
            - size(bounds)
            - col("n_inner_turns")
        )
        initials = array_join("parts.initials", "")
        illegal = length(initials) - 1 - regexp_count(initials, lit("[sa](?=u)|u(?=a)"))
        return merged.select(
            "conv_id",
            zeroifnull(gaps).alias("gaps"),
            *FAULTS,
            illegal.cast("bigint").alias("illegal"),
            "cost",
            array_join("parts.audit", "").alias("audit"),
        )


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), part_turns: int = PART_TURNS
) -> RepairResult:
    """Repair each conversation to an optional system turn plus user/assistant pairs, or no turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; roles are matched on their first
    letter. A turn is flagged with the first fault that applies: blank, duplicate (same role and
    text as an earlier turn), or truncated (does not end in one of ``.!?``). Each turn is kept (K),
    relabelled with the expected role (R) or deleted (D), and empty turns may be inserted (I).
    Blanks and duplicates are always deleted. Cost ties are broken by taking the lexicographically
    smallest edit sequence.

    Null turn numbers sort first, and ties are ordered by role and text. A null role or text is
    treated as empty, null ids form one conversation, and a repeated row is a duplicate. Extra
    columns are ignored, and empty input returns no rows. The repair is optimal for conversations of
    any length: parts of up to ``part_turns`` turns are solved in parallel, and only their costs are
    combined sequentially.
    """
    df = turns.select(
        struct("conv_id").alias("conv"),
        col("turn").cast("bigint").alias("turn"),
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    by_size = split_by_group_size(df, GroupSpec.measure(df, "conv"))
    part_dfs = (
        _split_into_parts(_flag_faults(subset, spec), part_turns)
        for subset, spec in by_size
    )
    parts = materialize(reduce(lambda acc, part_df: acc.union(part_df), part_dfs))
    solved = join_lookup(
        parts, _compute_plans(parts, costs), ["backwards"], "inner", ["conv", "part"]
    )
    selected = join_lookup(
        solved, _select_plans(solved.where(col("n_parts") > 1)), ["conv", "part"]
    )
    # Single-part conversations default to the first plan, which begins in the start state.
    plan = col("plans")[zeroifnull("choice")]
    planned = selected.withColumns(
        {name: plan[name] for name in ("entry", "audit", "cost")}
    )
    return RepairResult(
        _apply_edits(planned).withColumn("conv_id", col("conv.conv_id"))
    )


def _flag_faults(turns: DataFrame, group_spec: GroupSpec) -> DataFrame:
    """Add each turn's position (``place``), conversation length (``n_turns``) and ``fault``."""
    numbered = number_rows(
        turns, group_spec, ["turn", "role", "text"], "place", "n_turns"
    )
    if group_spec.fit_one_task:
        by_content = Window.partitionBy("conv", "role", "text").orderBy("place")
        flagged = numbered.withColumn("is_first", row_number().over(by_content) == 1)
    else:
        by_content = numbered.groupBy("conv", "role", unhex(sha2("text", 256)))
        first_seen = by_content.agg(
            F.min("place").alias("place"), lit(True).alias("is_first")
        )
        flagged = numbered.join(
            first_seen["conv", "place", "is_first"], ["conv", "place"], "left"
        )
    last_char = right(rtrim("text", lit(_WHITE_SPACE)), lit(1))
    fault = (
        when(last_char == "", "blank")
        .when(~col("is_first").eqNullSafe(True), "duplicate")
        .when(~last_char.isin(*".!?"), "truncated")
    )
    return flagged.withColumn("fault", fault)


def _split_into_parts(flagged: DataFrame, part_turns: int) -> DataFrame:
    """Return one row per part with its ``turns``, counts and reversed signature (``backwards``)."""
    fault = col("fault")
    first_char = left("role", lit(1))
    initial = when(first_char.isin(*"sua"), first_char).otherwise("o")
    symbol = (
        when(fault.isNull(), initial)
        .when(fault == "truncated", upper(initial))
        .otherwise(MUST_DELETE)
    )
    fields = (
        "place",
        "turn",
        "role",
        "text",
        initial.alias("initial"),
        symbol.alias("symbol"),
    )
    # Only a part's minimum and maximum turn numbers can also appear in another part.
    boundary_turns = array_compact(array_distinct(array(F.min("turn"), F.max("turn"))))
    grouped = flagged.groupBy(
        "conv", expr(f"(place - 1) div {part_turns}").alias("part")
    ).agg(
        F.max(expr(f"(n_turns - 1) div {part_turns} + 1")).alias("n_parts"),
        sort_array(collect_list(struct(*fields))).alias("turns"),
        *(count_if(fault == name).alias(name) for name in FAULTS),
        boundary_turns.alias("outer_turns"),
    )
    end_marker = when(col("part") == col("n_parts") - 1, CLOSED).otherwise(OPEN)
    return grouped.withColumns(
        {
            "backwards": reverse(concat(array_join("turns.symbol", ""), end_marker)),
            "initials": array_join("turns.initial", ""),
            "n_inner_turns": size(
                array_except(array_compact("turns.turn"), "outer_turns")
            ),
        }
    )


def _compute_plans(parts: DataFrame, costs: EditCosts) -> DataFrame:
    """Compute the candidate ``plans`` for each distinct signature.

    The reversed signatures are range-partitioned, so each task solves branches of the graph.
    Adjacent tasks overlap only in the nodes of the one suffix at their partition boundary.
    """
    schema = StructType.fromDDL(f"backwards string, {_PLANS_SCHEMA}")
    arrow_schema = _arrow_schema(parts, schema)

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, signatures = tee(
            signature for batch in batches for signature in batch[0].to_pylist()
        )
        return _to_record_batches(
            zip(keys, solve_signatures(signatures, costs)), arrow_schema
        )

    return (
        parts.select("backwards")
        .distinct()
        .sort("backwards")
        .mapInArrow(solve_partition, schema)
    )


def _select_plans(solved: DataFrame) -> DataFrame:
    """Select each part's plan index as ``choice``, without shuffling turns or audit strings."""
    schema = (
        StructType([solved.schema["conv"]]).add("part", "long").add("choice", "integer")
    )
    arrow_schema = _arrow_schema(solved, schema)

    def choose_plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        choices = (
            (conv, part, choice)
            for conv, parts in groupby(rows, itemgetter("conv"))
            for part, choice in enumerate(
                choose_part_plans(map(itemgetter("plans"), parts))
            )
        )
        return _to_record_batches(choices, arrow_schema)

    plan_costs = transform("plans", lambda plan: plan.dropFields("audit")).alias(
        "plans"
    )
    partitioned = solved.select("conv", "part", plan_costs).repartition("conv")
    return partitioned.sortWithinPartitions("conv", desc("part")).mapInArrow(
        choose_plans, schema
    )


def _apply_edits(parts: DataFrame) -> DataFrame:
    """Apply each part's ``audit`` edits to its turns and add the result as ``repaired``."""

    def edit_turn(edits: Column, turn: Column) -> Column:
        def build_turn(edit_code: Column) -> Column:
            original = when(edit_code != "I", turn)
            text = coalesce(original["text"], lit("")).alias("text")
            copied_fields = (original[name].alias(name) for name in ("turn", "role"))
            return struct(*copied_fields, text, edit_code.alias("edit"))

        return transform(regexp_extract_all(edits, lit("[IKR]"), 0), build_turn)

    def with_expected_role(turn: Column, position: Column) -> Column:
        expected = when((position + col("shift")) % 2 == 0, "user").otherwise(
            "assistant"
        )
        return turn.withField(
            "role", when(turn["edit"] == "K", turn["role"]).otherwise(expected)
        )

    # Group each turn's edit with the insertions before it. Trailing insertions form a final group.
    edits = regexp_extract_all("audit", lit("I*[DKR]|I+"), 0)
    first_turn = get("repaired", 0)
    starts_with_system = (first_turn["edit"] == "K") & first_turn["role"].startswith(
        "s"
    )
    follows_user_turn = col("entry") == AFTER_USER
    return (
        parts.withColumn("repaired", flatten(zip_with(edits, "turns", edit_turn)))
        .withColumn("shift", (follows_user_turn | starts_with_system).cast("int"))
        .withColumn("repaired", transform("repaired", with_expected_role))
    )


def _arrow_schema(df: DataFrame, schema: StructType) -> pa.Schema:
    use_large_types = (
        df.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    return to_arrow_schema(schema, prefers_large_types=use_large_types)


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch_rows in batched(rows, _BATCH_ROWS):
        yield pa.record_batch(list(map(list, zip(*batch_rows))), schema=schema)
