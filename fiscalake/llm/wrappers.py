"""Extract the main text of web pages using per-host wrapper induction.

A host's wrapper is a tree that its pages are aligned to by simple tree matching. Text frequencies at each node
separate the template, which is constant across articles, from the slots whose content varies. This step
shuffles only outlines and digests, so it tolerates any skew in the number of pages per host.

Pages have `page_id`, `url` and `html` columns. Rows with a null id are dropped, and duplicate ids are resolved
by keeping the greatest HTML, then the greatest URL. Other columns are ignored; empty input gives empty output.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fiscalake.llm.corpus import lookup, deduplicate_by_key
from fiscalake.llm.main_region import article_nodes, candidate_weights
from fiscalake.llm.outlines import align, merge_outlines, outline_of
from fiscalake.llm.page_blocks import Page, parse_page
from fiscalake.llm.rolling import ascii_lower
from fiscalake.llm.words import rows_to_batches
from fiscalake.operators.ranking import top_n_per_group
from fiscalake.scratch import materialize

# A node is treated as navigation if its fraction of non-link text is below this threshold.
_MIN_NON_LINK_RATIO = 0.2

# Fields for one text in a node. `is_candidate` means the markup does not rule it out as article content.
_SLOT_TEXT_FIELDS = {
    "digest": pa.int64(),
    "chars": pa.int32(),
    "unlinked": pa.int32(),
    "is_candidate": pa.bool_(),
}
_PAGE_SUMMARY_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "outline": pa.string(),
        "fillings": pa.list_(pa.struct({"node": pa.int32()} | _SLOT_TEXT_FIELDS)),
    }
)
_SLOT_TEXT_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "host_pages": pa.int64(),
        "slot": pa.int32(),
        "opens": pa.bool_(),
    }
    | _SLOT_TEXT_FIELDS
)


@dataclass(frozen=True)
class TemplateRule:
    """Thresholds for template detection. Duplicates and near-duplicates count as roughly one article.

    Attributes:
        layouts: Number of a host's most frequent outlines to merge into its tree. All its pages are still
            aligned and counted, and unmatched parts of a page are scored on their own text.
        constant_over: A node with constant text is template if at least this many articles share it.
        rotating_over: Any node, even a headline, is template if it averages at least this many articles per text.
        common_share: A text in a variable slot is template if it appears there on at least this fraction of
            the host's pages, and the slot occurs in at least `rotating_over` articles.
    """

    layouts: int = 16
    constant_over: float = 1.8
    rotating_over: float = 4.5
    common_share: float = 0.9


def induce_wrappers(pages: DataFrame, rule: TemplateRule = TemplateRule()) -> DataFrame:
    """Learn a wrapper for each `host`: its `tree` and text `slots`. The result can be reused for later crawls.

    Each slot has a node index (`slot`) and a `weight`, which is the typical amount of variable text per page,
    or 0 for navigation and rotating boilerplate. It also has an `is_constant` flag and `constants`, the digests
    of texts that recur among its variable content.
    """
    host_html = _with_host(pages).dropna(subset="host").select("host", "html")
    summaries = materialize(
        host_html.mapInArrow(_summarise_pages, from_arrow_schema(_PAGE_SUMMARY_SCHEMA)),
        "sketches",
    )
    layouts = materialize(summaries.groupBy("host", "outline").count(), "layouts")
    top_layouts = top_n_per_group(
        layouts, ["host"], [F.desc("count"), "outline"], rule.layouts
    )
    merge_udf = F.arrow_udf(_merge_outlines_batch, "string")
    trees = (
        top_layouts.groupBy("host")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "outline")))["outline"].alias(
                "outlines"
            )
        )
        .join(layouts.groupBy("host").agg(F.sum("count").alias("host_pages")), "host")
        .select("host", "host_pages", merge_udf("outlines").alias("tree"))
    )
    trees = lookup(trees, "trees", F.octet_length("host") + F.octet_length("tree"))
    slot_texts = summaries.join(trees, "host").mapInArrow(
        _align_texts_to_slots, from_arrow_schema(_SLOT_TEXT_SCHEMA)
    )
    return _score_slots(slot_texts, rule).join(trees.drop("host_pages"), "host")


def extract_main_text(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Return each page's `page_id`, `url` and main `text`, with one article block per line in document order.

    Character references are decoded and whitespace within a block is collapsed. HTML is never truncated;
    if it is null or has no article, the text is empty. If a page has no host, or its host has no wrapper
    or no other pages, extraction uses only the page's own markup and text.
    """
    row_bytes = F.expr(
        "aggregate(slots, octet_length(host || tree), (size, slot) -> size + 48 + 8 * size(slot.constants))"
    )
    joined = _with_host(pages).join(
        lookup(wrappers, "wrappers", row_bytes), "host", "left"
    )
    return joined.select(
        "page_id",
        "url",
        F.arrow_udf(_extract_text_batch, "string")("html", "tree", "slots").alias(
            "text"
        ),
    )


def _with_host(pages: DataFrame) -> DataFrame:
    host = ascii_lower(F.regexp_extract("url", r"://([^/?#]*)", 1))
    return deduplicate_by_key(
        pages.select("page_id", "html", "url"), "page_id", "html"
    ).withColumn("host", F.nullif(host, F.lit("")))


def _score_slots(slot_texts: DataFrame, rule: TemplateRule) -> DataFrame:
    """Score each host's `slots`. The data collected per host is bounded by its tree size and page size."""
    is_common = F.col("pages") >= F.greatest(
        rule.common_share * F.col("host_pages"), F.lit(rule.rotating_over)
    )
    slot_stats = (
        slot_texts.groupBy("host", "host_pages", "slot", "digest")
        .agg(
            F.count("*").alias("pages"),
            F.count_if("opens").alias("opens"),
            *(
                F.max(name).alias(name)
                for name in ("chars", "unlinked", "is_candidate")
            ),
        )
        .groupBy("host", "slot")
        .agg(
            F.sum("opens").alias("pages"),
            F.count("*").alias("texts"),
            F.expr("sum(chars) / sum(pages * chars) AS novelty"),
            F.expr("sum(pages * unlinked) AS unlinked"),
            F.expr("sum(pages * chars) AS chars"),
            F.expr("sum(IF(is_candidate, unlinked, 0)) AS prose"),
            F.collect_list(F.when(is_common, F.col("digest"))).alias("constants"),
        )
    )
    # Use the slot with the most prose as the baseline for how often whole articles are duplicated.
    baseline_novelty = F.max_by("novelty", F.struct("prose", -F.col("novelty"))).over(
        Window.partitionBy("host")
    )
    articles_per_text = baseline_novelty / F.col("novelty")
    weight = (
        F.col("unlinked") / F.col("pages") / F.greatest(articles_per_text, F.lit(1))
    )
    is_template = (articles_per_text >= rule.rotating_over) | (
        F.col("unlinked") < _MIN_NON_LINK_RATIO * F.col("chars")
    )
    has_enough_articles = baseline_novelty * F.col("pages") >= rule.rotating_over
    slot = F.struct(
        "slot",
        F.when(is_template, 0.0).otherwise(weight).alias("weight"),
        ((F.col("texts") == 1) & (articles_per_text >= rule.constant_over)).alias(
            "is_constant"
        ),
        F.when(has_enough_articles, F.sort_array("constants"))
        .otherwise(F.array())
        .alias("constants"),
    )
    scored_slots = slot_stats.select("host", slot.alias("slot"))
    return scored_slots.groupBy("host").agg(
        F.sort_array(F.collect_list("slot")).alias("slots")
    )


def _digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), signed=True)


def _compute_local_weights(page: Page) -> list[float]:
    """Weight each node by its non-link text length on this page alone; navigation nodes get 0."""
    chars, non_link_chars = (
        [0] * len(outline_of(page.outline).lines) for _ in range(2)
    )
    for block in page.blocks:
        chars[block.node] += len(block.text)
        non_link_chars[block.node] += block.unlinked
    return [
        non_link if non_link >= _MIN_NON_LINK_RATIO * total else 0
        for total, non_link in zip(chars, non_link_chars)
    ]


def _summarise_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def summarise_page(host: str, page: Page) -> tuple:
        weights = candidate_weights(
            outline_of(page.outline), _compute_local_weights(page)
        )
        unique_blocks = {
            (block.node, block.text): block for block in page.blocks
        }.values()
        node_texts = [
            (node, _digest(text), len(text), non_link, weights[node] > 0)
            for node, text, non_link in unique_blocks
        ]
        return host, page.outline, node_texts

    for batch in batches:
        pages = (parse_page(markup.as_py()) for markup in batch["html"])
        yield from rows_to_batches(
            map(summarise_page, batch["host"].to_pylist(), pages), _PAGE_SUMMARY_SCHEMA
        )


def _merge_outlines_batch(outlines: pa.Array) -> pa.Array:
    return pa.array(map(merge_outlines, outlines.to_pylist()), pa.string())


def _align_texts_to_slots(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each text to the slot its node aligns with. `opens` flags a page's first text in each slot."""

    def iter_slot_texts(page: dict) -> Iterator[tuple]:
        node_to_slot = align(page["outline"], page["tree"])
        seen_slots = set()
        for node_text in page["fillings"]:
            if (slot := node_to_slot.get(node_text.pop("node"))) is not None:
                yield page["host"], page[
                    "host_pages"
                ], slot, slot not in seen_slots, *node_text.values()
                seen_slots.add(slot)

    pages = (page.as_py() for batch in batches for page in batch.to_struct_array())
    return rows_to_batches(
        (row for page in pages for row in iter_slot_texts(page)), _SLOT_TEXT_SCHEMA
    )


def _extract_text_batch(markup: pa.Array, trees: pa.Array, slots: pa.Array) -> pa.Array:
    rows = (
        (parse_page(html.as_py()), tree.as_py(), host_slots.as_py())
        for html, tree, host_slots in zip(markup, trees, slots)
    )
    return pa.array([_extract_page_text(*row) for row in rows], pa.string())


def _extract_page_text(page: Page, tree: str | None, slots: list[dict] | None) -> str:
    outline = outline_of(page.outline)
    weights = _compute_local_weights(page)
    constants = {}
    slots_by_node = {slot["slot"]: slot for slot in slots or []}
    for node, wrapper_node in (align(page.outline, tree) if tree else {}).items():
        if slot := slots_by_node.get(wrapper_node):
            # Exempt headlines, since a few articles can legitimately share one.
            is_template = slot["is_constant"] and outline.tags[node] != "h1"
            weights[node], constants[node] = 0 if is_template else slot["weight"], slot[
                "constants"
            ]
    text_nodes = {block.node for block in page.blocks}
    content_nodes = article_nodes(
        outline, [weight * (node in text_nodes) for node, weight in enumerate(weights)]
    )
    blocks = [block for block in page.blocks if block.node in content_nodes]

    # If recurring text dominates, it is a duplicated article rather than boilerplate, so keep it.
    recurring_mask = [
        bool(constants.get(node)) and _digest(text) in constants[node]
        for node, text, _ in blocks
    ]
    char_counts = Counter()
    for block, is_recurring in zip(blocks, recurring_mask):
        char_counts[is_recurring] += len(block.text)
    is_duplicate = char_counts[True] > 4 * char_counts[False]
    return "\n".join(
        block.text
        for block, is_recurring in zip(blocks, recurring_mask)
        if is_duplicate or not is_recurring
    )
