"""Extract the main text of web pages using a site style tree.

All pages from a host are merged into one tree. Nodes whose structure and text repeat across many
pages are boilerplate, while nodes that vary are content. Both kinds of variation are measured by
entropy: of an element's styles, and of each text block across the site's pages. See Yi et al.,
"Eliminating Noisy Information in Web Pages for Data Mining".

The trees are DataFrames built by aggregation, so no task has to hold an entire site. Tree traversal
runs once per layout (a distinct page outline) and needs one shuffle regardless of tree depth.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate, takewhile

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tripmart.llm.markup import ARTICLE, FURNITURE, HEADLINE, parse_outline
from tripmart.llm.tables import sanitize_text
from tripmart.llm.words import chunk_texts
from tripmart.operators.joins import HotKeyConfig, join_lookup
from tripmart.operators.materialize import (
    Measured,
    materialize_with_stats,
    spill_to_parquet,
)

# The weight of an element's descendants in its importance decays by this factor per style.
_ATTENUATION = 0.9

# A node with this threshold on most of its pages is classified as noise regardless of its entropy.
_UNREACHABLE_THRESHOLD = 1.5

_HOST_PATTERN = r"^(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)"

_NODE_TYPE = pa.struct(
    dict.fromkeys(("node", "parent", "style", "chars", "zone"), pa.int64())
)
_BLOCK_TYPE = pa.struct(
    {"position": pa.int32(), "text": pa.string(), "is_first": pa.bool_()}
)
_OUTLINE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "nodes": pa.list_(_NODE_TYPE),
        "blocks": pa.list_(_BLOCK_TYPE),
    }
)
_SCORED_NODE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("layout", "node", "position", "last", "pages"), pa.int64()),
        **dict.fromkeys(("importance", "bar"), pa.float64()),
        "is_content": pa.bool_(),
    }
)


def extract_main_text(
    pages: DataFrame,
    threshold: float = 0.7,
    lenient_threshold: float = 0.25,
    use_markup: bool = True,
) -> DataFrame:
    """Return each `page_id` and `url` with its main `text`, as ordered blocks joined by blank lines.

    Thresholds are fractions of the importance of a page's main content. Content outside the article
    must reach `threshold`. Content inside it, and entire subtrees outside it, must reach
    `lenient_threshold`. Ads and reader comments vary as much as articles do, and no template can be
    inferred from a single-page site. To handle these cases, `use_markup` assigns zero importance to
    content whose tags, roles, class names or links mark it as boilerplate, and also removes
    containers outside the one that holds both the headline and most of the text.

    Each input row produces one output row regardless of its id, and duplicate rows count as separate
    pages. Null pages and pages without text produce an empty string. A page without a host is
    treated as its own site.
    """
    html = sanitize_text("html")
    host = F.regexp_extract(F.lower(F.trim(sanitize_text("url"))), _HOST_PATTERN, 1)
    site = F.when(host != "", host).otherwise(F.md5(html)).alias("site")
    id_columns = (F.col("page_id").cast("long"), F.col("url").cast("string"))
    parse = partial(_parse_outlines, use_markup=use_markup)
    outlines = pages.select(*id_columns, site, html.alias("html")).mapInArrow(
        parse, from_arrow_schema(_OUTLINE_SCHEMA)
    )
    outlines = spill_to_parquet(outlines.withColumn("layout", F.xxhash64("nodes.node")))

    layouts = spill_to_parquet(_aggregate_layouts(outlines))
    entropies = _compute_node_entropies(outlines, layouts)
    scored_nodes = spill_to_parquet(
        _score_layouts(layouts, entropies, threshold, lenient_threshold)
    )
    noise_nodes = materialize_with_stats(
        _build_style_tree(scored_nodes).where("is_noise").select("node"),
        spill_to_parquet,
    )
    noise_subtrees = join_lookup(
        scored_nodes, noise_nodes, {"node": "node"}, {}, "left_semi"
    )
    branches = F.flatten(F.collect_list(F.array("position", "last"))).alias("branches")
    noise_ranges = materialize_with_stats(
        noise_subtrees.groupBy("layout").agg(branches), spill_to_parquet
    )

    hot_key_config = HotKeyConfig(outlines.select("layout"), ["page_id", "url"])
    joined = join_lookup(
        outlines,
        noise_ranges,
        {"layout": "layout"},
        {"branches": "branches"},
        hot=hot_key_config,
    )
    content_blocks = F.expr(
        """filter(blocks, block -> branches IS NULL OR NOT exists(
            sequence(0, size(branches) - 1, 2),
            at -> block.position >= branches[at] AND block.position <= branches[at + 1]))"""
    )
    return joined.select(
        "page_id", "url", F.array_join(content_blocks["text"], "\n\n").alias("text")
    )


def _parse_outlines(
    batches: Iterator[pa.RecordBatch], use_markup: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first_row, html_chunk in chunk_texts(batch["html"]):
            rows = batch.slice(first_row, len(html_chunk))
            pages = zip(html_chunk.to_pylist(), rows["site"].to_pylist(), strict=True)
            nodes, blocks = zip(
                *(parse_outline(*page, use_markup) for page in pages), strict=True
            )
            yield pa.record_batch(
                [rows["page_id"], rows["url"], nodes, blocks], _OUTLINE_SCHEMA
            )


def _aggregate_layouts(outlines: DataFrame) -> DataFrame:
    """Return the nodes of each distinct layout with their `pages` count and total `chars`."""
    site = F.col("nodes")[0]["node"].alias("site")
    nodes = outlines.select(
        "layout", site, F.posexplode("nodes").alias("position", "own")
    )
    return (
        nodes.select("layout", "site", "position", "own.*")
        .groupBy("layout", "site", "position", "node", "parent", "style", "zone")
        .agg(F.count("*").alias("pages"), F.sum("chars").alias("chars"))
    )


def _compute_node_entropies(outlines: DataFrame, layouts: DataFrame) -> Measured:
    """Compute the number of `styles` and the `own` importance (0 to 1) of each `node`.

    For an element, importance is the entropy of its styles, using its page count as the log base.
    For a content node, it is one minus the mean entropy of its text across the site's pages, where
    a block shared by `n` pages has entropy log `n`.
    """
    pages = F.col("pages")
    style_counts = layouts.groupBy("site", "node", "zone", "style").agg(
        F.sum(pages).alias("pages")
    )
    blocks = F.expr(
        """transform(filter(blocks, block -> block.is_first), block -> named_struct(
            'node', nodes[block.position].node,
            'digest', xxhash64(block.text),
            'size', octet_length(block.text)))"""
    )
    block_counts = (
        outlines.select(F.inline(blocks)).groupBy("node", "digest", "size").count()
    )
    weight = F.col("size") * F.col("count")
    combined_counts = style_counts.unionByName(block_counts, allowMissingColumns=True)
    nodes = combined_counts.groupBy("node").agg(
        *(F.max(name).alias(name) for name in ("site", "zone")),
        F.sum(pages).alias("pages"),
        F.count("style").alias("styles"),
        (F.sum(pages * F.log(pages)) / F.sum(pages)).alias("sameness"),
        (F.sum(weight * F.log("count")) / F.sum(weight)).alias("spread"),
    )
    sites = materialize_with_stats(
        layouts.where("position = 0").groupBy("site").agg(F.sum(pages).alias("pages"))
    )
    hot_key_config = HotKeyConfig(layouts.select("site"), ["node"])
    nodes = join_lookup(
        nodes, sites, {"site": "site"}, {"pages": "site_pages"}, hot=hot_key_config
    )
    own_importance = (
        F.when(F.col("zone") == FURNITURE, 0.0)
        .when(F.isnotnull("zone"), 1 - F.col("spread") / F.log1p("site_pages"))
        .when(pages > 1, 1 - F.col("sameness") / F.log(pages))
        .otherwise(1.0)
    )
    return materialize_with_stats(
        nodes.select("node", "styles", own_importance.alias("own")), spill_to_parquet
    )


def _score_layouts(
    layouts: DataFrame, entropies: Measured, strict: float, lenient: float
) -> DataFrame:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_row in range(0, len(batch), 100):
                chunk = batch["nodes"].slice(first_row, 100).to_pylist()
                rows = [
                    row
                    for nodes in chunk
                    for row in _score_layout(nodes, strict, lenient)
                ]
                yield pa.RecordBatch.from_pylist(rows, _SCORED_NODE_SCHEMA)

    joined = join_lookup(
        layouts, entropies, {"node": "node"}, {"styles": "styles", "own": "own"}
    )
    node = F.struct(
        "position", *(name for name in joined.columns if name != "position")
    )
    trees = joined.groupBy("layout").agg(
        F.sort_array(F.collect_list(node)).alias("nodes")
    )
    return trees.mapInArrow(score_batches, from_arrow_schema(_SCORED_NODE_SCHEMA))


def _score_layout(nodes: list[dict], strict: float, lenient: float) -> list[dict]:
    """Set each node's composite `importance`, threshold (`bar`) and `last` subtree position.

    An element's importance combines its own with that of its children, weighted by text length. The
    main content is the content node that maximises text length times squared importance. Its
    ancestors have a threshold of zero.
    """
    for node in nodes:
        node.update(is_content=node["style"] is None, last=node["position"], below=0.0)
    for node in reversed(nodes):
        child_weight = 0 if node["is_content"] else _ATTENUATION ** node["styles"]
        child_importance = node["below"] / max(node["chars"], 1)
        node["importance"] = (1 - child_weight) * node[
            "own"
        ] + child_weight * child_importance
        if node["parent"] >= 0:
            parent = nodes[node["parent"]]
            parent["chars"] += node["chars"]
            parent["below"] += node["importance"] * node["chars"]
            parent["last"] = max(parent["last"], node["last"])

    main_node = max(
        nodes, key=lambda node: (node["is_content"], node["own"] ** 2 * node["chars"])
    )
    for node, fraction in zip(
        nodes, _compute_node_thresholds(nodes, main_node, strict, lenient), strict=True
    ):
        node["bar"] = fraction * main_node["importance"]
    return nodes


def _compute_node_thresholds(
    nodes: list[dict], main_node: dict, strict: float, lenient: float
) -> Iterator[float]:
    """Yield each node's threshold as a fraction of the main content's importance."""
    article_positions = set()
    for node in [main_node, *(node for node in nodes if node["zone"] == ARTICLE)]:
        article_positions.update(
            list(
                takewhile(
                    lambda pos: pos not in article_positions, _path_to_root(nodes, node)
                )
            )
        )
    article_positions.update(_subtree_range(nodes[main_node["parent"]]))
    article_root = _find_article_root(nodes, main_node)
    article_root_path = set(_path_to_root(nodes, article_root))
    for node in nodes:
        if node["position"] in article_positions:
            yield lenient if node["is_content"] else 0.0
        elif not node["is_content"]:
            yield lenient
        elif (
            node["position"] in _subtree_range(article_root)
            or node["parent"] in article_root_path
        ):
            yield strict
        else:
            yield _UNREACHABLE_THRESHOLD


def _find_article_root(nodes: list[dict], main_node: dict) -> dict:
    """Find the main content's lowest ancestor with a headline and most of the weighted text."""
    weights = (
        node["is_content"] * node["importance"] * node["chars"] for node in nodes
    )
    cum_weights = [0, *accumulate(weights)]
    cum_headlines = [0, *accumulate(node["zone"] == HEADLINE for node in nodes)]
    for start in _path_to_root(nodes, main_node):
        stop = nodes[start]["last"] + 1
        has_most_text = 2 * (cum_weights[stop] - cum_weights[start]) > cum_weights[-1]
        if (
            has_most_text
            and cum_headlines[stop] > cum_headlines[start]
            and not nodes[start]["is_content"]
        ):
            return nodes[start]
    return nodes[0]


def _path_to_root(nodes: list[dict], node: dict) -> Iterator[int]:
    position = node["position"]
    while position >= 0:
        yield position
        position = nodes[position]["parent"]


def _subtree_range(node: dict) -> range:
    return range(node["position"], node["last"] + 1)


def _build_style_tree(scored_nodes: DataFrame) -> DataFrame:
    """Return each `node` of every site with its mean `importance` and an `is_noise` flag.

    An element that contains the article on at least one page is never pruned as a whole.
    """

    def weighted_mean(name: str) -> Column:
        return F.sum(F.col(name) * F.col("pages")) / F.sum("pages")

    threshold = F.when(F.col("is_content"), weighted_mean("bar")).otherwise(
        F.min("bar")
    )
    is_noise = (weighted_mean("importance") < threshold) | (F.max("importance") == 0)
    by_node = scored_nodes.groupBy("node", "is_content")
    return by_node.agg(
        weighted_mean("importance").alias("importance"), is_noise.alias("is_noise")
    )
