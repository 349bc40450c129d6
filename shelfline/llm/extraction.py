"""Main text extraction from web pages, using site-level template detection.

Every DOM subtree is hashed, the hashes are counted per host, and frequent subtrees are removed.
Frequency is relative to the host's pages that have the same layout position, so a section's
template is detected regardless of the size of the rest of the host. Comments and one-off ads vary
between pages, so they are detected by their markup instead. Pages are parsed map-side, so no HTML
is shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.documents import per_text
from shelfline.llm.page_blocks import (
    LAYOUT_SCHEMA,
    SUBTREES_SCHEMA,
    page_layout,
    page_subtrees,
)
from shelfline.operators.skew import lookup_join
from shelfline.workspace import materialize_with_stats

HOST_PATTERN = r"^[^/?#]*//(?:[^/?#]*@)?([^/?#]+)"


@dataclass(frozen=True)
class RecurrenceThreshold:
    """Minimum count (``pages``) and fraction (``share``) of pages that must contain a subtree."""

    pages: int
    share: float

    def reached(self, total_col: str) -> Column:
        """Return whether ``n_pages`` meets both minimums, with ``total_col`` as the denominator."""
        n_pages = F.col("n_pages")
        return (n_pages >= self.pages) & (n_pages / F.col(total_col) >= self.share)


@dataclass(frozen=True)
class TemplateRule:
    """Thresholds for classifying a subtree as part of a site's template.

    A subtree that meets the ``everywhere`` threshold is template content, even inside an article.
    One that only meets ``often`` may be a rotating banner or a frequently quoted paragraph. It is
    removed only outside articles, and only if such subtrees account for more than ``slot_share``
    of the host's subtree occurrences in that slot (layout position).

    ``often`` is relative to the host's pages that have the subtree's slot. ``everywhere`` is
    relative to those that have its layout region, since a quotation may be the only subtree in
    its slot. Recurring content that makes up most of an article is treated as text shared with
    near-duplicate pages rather than boilerplate, and is removed only if it meets ``everywhere``
    across the whole host.
    """

    everywhere: RecurrenceThreshold = RecurrenceThreshold(pages=5, share=0.8)
    often: RecurrenceThreshold = RecurrenceThreshold(pages=3, share=0.02)
    slot_share: float = 0.5


def extract_main_text(
    pages: DataFrame, rule: TemplateRule = TemplateRule()
) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and its ``n_chars`` for each input row.

    ``n_blocks`` is the number of text blocks on the page, and ``n_template_blocks`` the number
    removed as template content. Character references are decoded, whitespace is collapsed, and
    blocks are joined with ``\\n``; a ``<br>`` ends a block.

    Pages are never truncated, and null or empty HTML yields ``''``. Template removal is skipped
    if the ``url`` has no host. Duplicate pages count once towards the thresholds, but duplicate
    rows are preserved in the output. Other columns are ignored.
    """
    templates = (
        find_template_subtrees(pages, rule)
        .groupBy("host", "digest")
        .agg(
            F.max("everywhere").alias("everywhere"),
            F.max("host_wide").alias("host_wide"),
        )
    )
    layout = per_text(page_layout, LAYOUT_SCHEMA)("html")
    parsed = pages.select("page_id", "url", _extract_host(), layout.alias("page"))
    parsed = materialize_with_stats(
        parsed.withColumn("row", F.monotonically_increasing_id())
    )
    subtrees = parsed.selectExpr("row", "host", "inline(page.subtrees)")
    template_spans = (
        lookup_join(subtrees, materialize_with_stats(templates), ["host", "digest"])
        .filter("everywhere OR NOT in_article")
        .groupBy("row")
        .agg(
            F.expr(
                "collect_list(struct(first, stop, host_wide OR NOT in_article AS sure)) spans"
            )
        )
    )
    joined = lookup_join(
        parsed, materialize_with_stats(template_spans), ["row"], "left"
    )

    def drop_blocks(span_filter: str) -> Column:
        in_span = f"exists(spans, s -> {span_filter} AND s.first <= i AND i < s.stop)"
        return F.expr(
            f"filter(page.blocks, (block, i) -> spans IS NULL OR NOT {in_span})"
        )

    retains_most_text = 2 * F.length(F.array_join("own", "")) >= F.length(
        F.array_join("whole", "")
    )
    return (
        joined.withColumns({"own": drop_blocks("true"), "whole": drop_blocks("s.sure")})
        .withColumn(
            "rest", F.when(retains_most_text, F.col("own")).otherwise(F.col("whole"))
        )
        .withColumn("text", F.array_join("rest", "\n"))
        .selectExpr(
            "page_id",
            "url",
            "text",
            "bigint(length(text)) AS n_chars",
            "size(page.blocks) AS n_blocks",
            "size(page.blocks) - size(rest) AS n_template_blocks",
        )
    )


def find_template_subtrees(
    pages: DataFrame, rule: TemplateRule = TemplateRule()
) -> DataFrame:
    """Return the ``digest`` of each template subtree per ``host``.

    ``everywhere`` flags subtrees that meet that threshold within their layout region, and
    ``host_wide`` flags those that meet it across all pages of the host.
    """
    subtrees_col = per_text(page_subtrees, SUBTREES_SCHEMA)("html").alias("subtrees")
    hashed = (
        pages.select(_extract_host(), "html")
        .filter("host != ''")
        .select("host", subtrees_col)
    )
    deduped = materialize_with_stats(hashed.distinct()).filter("size(subtrees) > 0")
    subtrees = deduped.selectExpr("host", "inline(subtrees)")
    counts = materialize_with_stats(
        subtrees.groupBy("host", "slot", "region", "digest").agg(
            F.count("*").alias("n_pages")
        )
    )
    candidates = counts.filter(
        F.col("n_pages") >= min(rule.often.pages, rule.everywhere.pages)
    )
    host_totals = deduped.groupBy("host").agg(F.count("*").alias("host_pages"))
    candidates = lookup_join(candidates, materialize_with_stats(host_totals), ["host"])
    for scope in ("slot", "region"):
        exploded = deduped.selectExpr(
            "host", f"explode(array_distinct(subtrees.{scope})) AS {scope}"
        )
        totals = exploded.groupBy("host", scope).agg(
            F.count("*").alias(f"{scope}_pages")
        )
        candidates = lookup_join(
            candidates, materialize_with_stats(totals), ["host", scope]
        )
    flags = {
        "often": rule.often.reached("slot_pages"),
        "everywhere": rule.everywhere.reached("region_pages"),
        "host_wide": rule.everywhere.reached("host_pages"),
    }
    recurring = materialize_with_stats(
        candidates.withColumns(flags).filter("often OR everywhere")
    )
    slot_keys = ["host", "slot"]
    slot_totals = counts.groupBy(slot_keys).agg(F.sum("n_pages").alias("filled"))
    frequent_totals = recurring.groupBy(slot_keys).agg(
        F.expr("sum(if(often, n_pages, 0)) AS filled_often")
    )
    joined = lookup_join(
        recurring,
        materialize_with_stats(frequent_totals.join(slot_totals, slot_keys)),
        slot_keys,
    )
    in_template_slot = F.col("filled_often") / F.col("filled") > rule.slot_share
    template = joined.filter(F.col("everywhere") | in_template_slot)
    return template.select("host", "digest", "n_pages", "everywhere", "host_wide")


def _extract_host() -> Column:
    return F.lower(F.regexp_extract("url", HOST_PATTERN, 1)).alias("host")
