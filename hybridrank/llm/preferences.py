"""Preference pairs for training: one shared prompt, two completions, and what to learn from in each.

The turns that a chosen and a rejected conversation have in common, from the first one on, are rendered
once as the prompt.  The rest of each is rendered as its completion, with the character spans of the
assistant's turns: only those are to be learnt, the other turns are masked.

Turns come in order of ``turn``, then role and text; repeated rows count once.  A null role or text is
empty.  A pair that lacks one side, or whose sides are equal, has an empty completion there.  Rows with
a null pair or side are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hybridrank.llm import batches as B

LEARNT_ROLE = "assistant"
RESULT = ("pair_id long, n_shared long, prompt string, chosen string, chosen_learn array<struct<start:long,end:long>>, "
          "rejected string, rejected_learn array<struct<start:long,end:long>>")


def render(turns: list[dict]) -> tuple[str, list[dict]]:
    """The text of ``turns`` and the spans of the assistant's own words, end mark included."""
    parts, spans, at = [], [], 0
    for turn in turns:
        role, text = turn["role"] or "", turn["text"] or ""
        head, body = f"<|{role}|>\n", f"{text}<|end|>\n"
        if role == LEARNT_ROLE:
            spans.append({"start": at + len(head), "end": at + len(head) + len(body)})
        parts += [head, body]
        at += len(head) + len(body)
    return "".join(parts), spans


def shared_turns(chosen: list[dict], rejected: list[dict]) -> int:
    """Length of the longest common prefix."""
    n = 0
    for a, b in zip(chosen, rejected):
        if (a["role"] or "", a["text"] or "") != (b["role"] or "", b["text"] or ""):
            break
        n += 1
    return n


def format_preferences(turns: DataFrame) -> DataFrame:
    """One row per pair from ``turns`` (``pair_id``, ``side`` 'chosen' or 'rejected', ``turn``, ``role``, ``text``)."""
    turns = turns.select("pair_id", "side", "turn", "role", "text").where("pair_id is not null and side in ('chosen', 'rejected')").distinct()
    turn = F.struct("turn", "role", "text")
    sides = turns.groupBy(F.col("pair_id").cast("long").alias("pair_id")).agg(
        *(F.array_sort(F.collect_list(F.when(F.col("side") == side, turn))).alias(side) for side in ("chosen", "rejected")))

    def form(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for pair, chosen, rejected in zip(*(c.to_pylist() for c in batch.columns)):
                n = shared_turns(chosen, rejected)
                (good, learn_good), (bad, learn_bad) = render(chosen[n:]), render(rejected[n:])
                rows.append((pair, n, render(chosen[:n])[0], good, learn_good, bad, learn_bad))
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), span, pa.string(), span]
            names = ["pair_id", "n_shared", "prompt", "chosen", "chosen_learn", "rejected", "rejected_learn"]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)

    return B.map_batches(sides, form, RESULT)
