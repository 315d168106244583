"""Helpers for finding regex match spans and formatting them as text. Offsets are zero-based, in code points."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.llm.arrays import bind, prefix_sums

_CONTEXT_CHARS = 40


def find_spans(text: Column, kind: str, pattern: str, prefilter: str) -> Column:
    """Return the leftmost non-overlapping matches as structs of ``kind``, ``start``, ``end``, ``value``, ``before``.

    ``before`` is a short preceding context that stops at the previous match. ``prefilter`` is a cheaper regex used to
    skip texts, and must match every text that ``pattern`` does. Null text has no matches, and ``pattern`` must not
    match the empty string.
    """

    def locate_matches(matches: Column) -> Column:
        def build_spans(gaps: Column) -> Column:
            def build_span(end: Column, index: Column) -> Column:
                return F.struct(
                    F.lit(kind).alias("kind"),
                    (end - F.length(matches[index])).alias("start"),
                    end.alias("end"),
                    matches[index].alias("value"),
                    F.substring(gaps[index], -_CONTEXT_CHARS, _CONTEXT_CHARS).alias(
                        "before"
                    ),
                )

            end_offsets = prefix_sums(
                F.transform(
                    matches,
                    lambda value, index: F.length(gaps[index]) + F.length(value),
                )
            )
            return F.transform(end_offsets, build_span)

        return F.when(F.size(matches) > 0, bind(F.split(text, pattern), build_spans))

    spans = F.when(
        text.rlike(prefilter),
        bind(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches),
    )
    return F.coalesce(spans, F.array())


def format_span_list(
    order_by: list[Column | str], where: Column | None = None
) -> Column:
    """Aggregate distinct spans matching ``where`` into comma-separated ``kind:start:end``, sorted by ``order_by``."""
    span = F.struct(*order_by, F.concat_ws(":", "kind", "start", "end").alias("text"))
    spans = F.collect_set(span if where is None else F.when(where, span))
    return F.array_join(F.sort_array(spans)["text"], ",")


def count_spans(kind: str, span_list: Column) -> Column:
    """Count the spans of the given kind in a string produced by ``format_span_list``."""
    return (
        F.regexp_count(span_list, F.lit(f"(?:^|,){kind}:"))
        .cast("long")
        .alias(f"n_{kind}")
    )
