"""Extract the main text of web pages with a site style tree (Yi, Liu and Li, 2003).

A host's DOMs are merged so that elements with the same path of tags and classes form one node. Anything repeated across
pages is template and anything that varies is content, so a node's importance is based on two entropies: that of its
styles (child sequences) and that of each of its texts across pages. Low-importance subtrees are pruned from each page.
Links and marked boilerplate, such as <nav> or class="ad", add no importance. This handles adverts and comments that
differ on every page, and hosts with too few pages to infer a template.

The tree is a node table built by aggregation, so a host of any size is distributed across the cluster. Null or empty
HTML produces empty text, and HTML is parsed in full at any length or depth. Each page without a host is its own site.
Every input row produces one row, including null ids and duplicate rows; duplicate HTML counts as one page of its site.
Ties between subtrees are broken by position in the page. An empty table produces an empty result. Other columns are
ignored.
"""

from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from skyledger.llm.columns import null_to_empty
from skyledger.llm.frames import broadcast_if_small
from skyledger.llm.html_outline import Outline, parse_outline
from skyledger.llm.page_pruning import (
    NodeStatistics,
    flag_boilerplate,
    compute_keep_mask,
)
from skyledger.llm.rows import iter_batches, iter_rows
from skyledger.storage.scratch import materialize

# Bare layout elements are identified by position among same-label siblings. All other same-label siblings are merged.
_POSITIONAL_TAGS = {"div", "section", "table", "tr", "td", "ul"}

_OUTLINE_FIELDS = {
    "layout": pa.int64(),
    "parents": pa.list_(pa.int32()),
    "labels": pa.list_(pa.string()),
    "nodes": pa.list_(pa.int64()),
    "styles": pa.list_(pa.string()),
    "block_elements": pa.list_(pa.int32()),
    "block_texts": pa.list_(pa.string()),
    "block_content": pa.list_(pa.int32()),
}


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), signed=True)


def _encode_outline(site: str, outline: Outline) -> tuple:
    """Map a page onto its site's style tree and return the values of the `_OUTLINE_FIELDS` columns."""
    elements = outline.elements
    blocks = outline.blocks
    nodes = [_hash(site)]
    styles = [[] for _ in elements]
    positions = Counter()
    for element in elements[1:]:
        if element.label in _POSITIONAL_TAGS:
            positions[element.parent, element.label] += 1
        nodes.append(
            _hash(
                f"{nodes[element.parent]}/{element.label}/{positions.get((element.parent, element.label))}"
            )
        )
        if styles[element.parent][-1:] != [element.label]:
            styles[element.parent].append(element.label)
    is_boilerplate = flag_boilerplate(outline)
    return (
        _hash(repr(sorted(set(nodes)))),
        [element.parent for element in elements],
        [element.label for element in elements],
        nodes,
        [",".join(style) for style in styles],
        [block.element for block in blocks],
        [block.text for block in blocks],
        [
            0 if is_boilerplate[block.element] else len(block.text) - block.link_chars
            for block in blocks
        ],
    )


def parse_page_outlines(pages: DataFrame) -> DataFrame:
    """Parse each page once and materialize its elements and blocks. Pages with the same nodes share a `layout`."""
    html = F.make_valid_utf8(null_to_empty(F.col("html")))
    host = F.lower(
        F.regexp_extract(
            F.trim("url"), r"^(?:[\w+.-]+://|//)?(?:[^/?#@]*@)?([^/?#:]*)", 1
        )
    )
    site = F.coalesce(F.nullif(host, F.lit("")), F.sha1(html))
    keyed_pages = pages.select(
        "page_id",
        "url",
        F.xxhash64(site, html).alias("page"),
        site.alias("site"),
        html.alias("html"),
    )
    schema = pa.schema(
        [
            *to_arrow_schema(keyed_pages.schema.toNullable()[:3]),
            *_OUTLINE_FIELDS.items(),
        ]
    )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (*keys, *_encode_outline(site, parse_outline(html)))
            for *keys, site, html in iter_rows(batches)
        )
        return iter_batches(rows, schema)

    return materialize(
        keyed_pages.mapInArrow(parse_batches, from_arrow_schema(schema)),
        compression="zstd",
    )


def build_style_tree(outlines: DataFrame) -> DataFrame:
    """Return each `node` across all sites with its `pages` count and `NodeStatistics`. Entropies use log base `pages`.

    A text that appears on k of a node's m pages has entropy log k / log m, and the node's text importance is 1 minus
    the character-weighted mean of those entropies. A node on a single page has importance 1.
    """

    def count_pages() -> Column:
        return F.count_distinct("page").alias("pages")

    elements = outlines.select("page", F.inline(F.arrays_zip("nodes", "styles")))
    style_counts = elements.groupBy(
        F.col("nodes").alias("node"), F.xxhash64("styles")
    ).agg(count_pages())
    raw_entropy = F.log(F.sum("pages")) - F.sum(
        F.col("pages") * F.log("pages")
    ) / F.sum("pages")
    style_stats = style_counts.groupBy("node").agg(
        F.sum("pages").alias("pages"),
        F.count("*").alias("styles"),
        raw_entropy.alias("style_spread"),
    )

    texts = F.expr(
        "transform(block_texts, text -> struct(xxhash64(text) AS hash, length(text) AS chars))"
    )
    nodes = F.transform("block_elements", lambda element: F.col("nodes")[element])
    blocks = outlines.select(
        "page",
        F.inline(
            F.arrays_zip(nodes.alias("node"), texts.alias("text"), "block_content")
        ),
    )
    text_counts = blocks.groupBy(
        "node", "text.hash", "text.chars", "block_content"
    ).agg(count_pages())
    chars = F.col("chars") * F.col("pages")
    text_stats = text_counts.groupBy("node").agg(
        F.sum(chars).alias("all_chars"),
        F.sum(F.col("block_content") * F.col("pages")).alias("all_content"),
        (F.sum(chars * F.log("pages")) / F.sum(chars)).alias("text_spread"),
    )

    def normalise_entropy(column_name: str, default: float) -> Column:
        return F.coalesce(
            F.round(F.try_divide(column_name, F.log("pages")), 6), F.lit(default)
        )

    return style_stats.join(text_stats, "node", "left").select(
        "node",
        "pages",
        "styles",
        normalise_entropy("style_spread", 1.0).alias("style_entropy"),
        (1 - normalise_entropy("text_spread", 0.0)).alias("text_importance"),
        (F.coalesce("all_chars", F.lit(0)) / F.col("pages")).alias("chars"),
        (F.coalesce("all_content", F.lit(0)) / F.col("pages")).alias("content_chars"),
    )


def _statistics_by_layout(outlines: DataFrame) -> DataFrame:
    """Return each layout's node statistics as a flat array, ordered by node hash."""
    layout_nodes = outlines.select(
        "layout", F.explode(F.array_distinct("nodes")).alias("node")
    ).distinct()
    stats = F.array(
        *(F.col(name).cast("double") for name in NodeStatistics._fields)
    ).alias("figures")
    by_layout = layout_nodes.join(build_style_tree(outlines), "node").groupBy("layout")
    flat_stats = F.flatten(
        F.sort_array(F.collect_list(F.struct("node", stats)))["figures"]
    )
    return broadcast_if_small(
        by_layout.agg(flat_stats.alias("figures")), 64 + 8 * F.size("figures")
    )


def extract_main_text(pages: DataFrame, min_importance: float = 0.25) -> DataFrame:
    """Return each page's `page_id`, `url` and `text`: its main content blocks in order, separated by blank lines.

    A subtree is pruned if its importance is below `min_importance` times that of the enclosing article.
    """
    outlines = parse_page_outlines(pages)
    schema = pa.schema([*to_arrow_schema(outlines.schema[:2]), ("text", pa.string())])
    n_fields = len(NodeStatistics._fields)

    def extract_page_text(
        parents: list,
        labels: list,
        nodes: list,
        stats: list,
        elements: list,
        texts: list,
    ) -> str:
        node_offsets = zip(
            sorted(Counter(nodes).items()), range(0, len(stats), n_fields)
        )
        stats_by_node = {
            node: NodeStatistics(*stats[i : i + n_fields]).shared_by(count)
            for (node, count), i in node_offsets
        }
        keep_mask = compute_keep_mask(
            parents, labels, [stats_by_node[node] for node in nodes], min_importance
        )
        return "\n\n".join(
            text for element, text in zip(elements, texts) if keep_mask[element]
        )

    def prune_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return iter_batches(
            (
                (page_id, url, extract_page_text(*page))
                for page_id, url, *page in iter_rows(batches)
            ),
            schema,
        )

    outlines_with_stats = outlines.join(_statistics_by_layout(outlines), "layout")
    input_columns = [
        "page_id",
        "url",
        "parents",
        "labels",
        "nodes",
        "figures",
        "block_elements",
        "block_texts",
    ]
    return outlines_with_stats.select(input_columns).mapInArrow(
        prune_pages, from_arrow_schema(schema)
    )
