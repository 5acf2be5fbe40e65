"""Extract the main text of web pages by inferring host templates (Arasu and Garcia-Molina, 2003).

Tokens that a template emits together occur equally often in every page, so tokens with the same
occurrence vector over a host's pages form an equivalence class. The frequent, properly nested
classes make up the template, and the remaining text fills its slots.
"""

import json
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    concat,
    inline,
    lower,
    octet_length,
    regexp_extract,
    shiftright,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from innledger.llm.copies import salted_left_join
from innledger.llm.markup import parse
from innledger.llm.slots import (
    TokenRole,
    fit_template,
    main_text,
    is_template_candidate,
)
from innledger.llm.workers import cache_per_worker, make_text_udf
from innledger.operators.joins import lookup_join
from innledger.sources.scratch import written

MIN_PAGES = 3
MIN_SHARE = 0.1
BROADCAST_BYTES = 16 << 20

_TEMPLATE_CACHE_SIZE = 128
_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#\s]*)"
_TOKENS_SCHEMA = "array<struct<token: long, is_element: boolean, position: int, count: int, chars: long>>"


def infer_templates(
    pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE
) -> DataFrame:
    """Return each host in ``pages`` (url, html) with its template: equivalence classes as JSON.

    A class must contain an HTML element and occur in at least ``min_pages`` and ``min_share`` of
    the host's pages, which bounds a template to 1 / ``min_share`` times the tokens of an average
    page. Occurrence vectors are compared by a sum of per-page hashes that is partially aggregated
    before the shuffle, so no task has to collect all pages of a host.
    """
    pages_with_host = pages.select(_extract_host().alias("host"), "url", "html").filter(
        "host <> ''"
    )
    tokens = pages_with_host.select(
        "host",
        xxhash64("url", "html").alias("page"),
        inline(make_text_udf(_count_tokens, _TOKENS_SCHEMA)("html")),
    )
    token_stats = tokens.groupBy("host", "token", "is_element").agg(
        F.count("*").alias("pages"),
        F.sum(shiftright(xxhash64("page", "count"), 32)).alias("vector"),
        F.sum("position").alias("position"),
        F.min("count").alias("fewest"),
        F.max("count").alias("most"),
        (F.sum("chars") / F.sum("count")).alias("mean_chars"),
    )
    host_thresholds = pages_with_host.groupBy("host").agg(
        (F.count("*") * min_share).alias("needed")
    )
    repeated_tokens = token_stats.filter(col("pages") >= min_pages)
    frequent_tokens = lookup_join(repeated_tokens, host_thresholds, "host").filter(
        "pages >= needed"
    )

    member = struct("position", "token", "fewest", "most", "mean_chars")
    equivalence_classes = frequent_tokens.groupBy("host", "pages", "vector").agg(
        sort_array(collect_list(member)).alias("members"),
        F.max("is_element").alias("anchored"),
    )
    template = to_json(sort_array(collect_list("members")))
    return (
        equivalence_classes.filter("anchored")
        .groupBy("host")
        .agg(template.alias("template"))
    )


def extract_main_text(
    pages: DataFrame,
    templates: DataFrame | None = None,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Extract the main text of ``pages`` (page_id, url, html), returning page_id, url and text.

    Removes template text, scripts, forms, link lists and anything marked up as a menu, header,
    footer, sidebar, notice, advert or comments. Character references are decoded, whitespace within
    a block is collapsed to one space, and blocks are joined by newlines. No template is applied to
    a page that has no host, or whose host has too few pages. A null or empty page yields empty
    text. Duplicate rows are preserved, and empty input gives empty output.

    ``templates`` are inferred from ``pages`` unless provided. They are broadcast if their total
    size is at most ``broadcast_bytes``; otherwise a salted join spreads each host over many tasks.
    """
    templates = written(infer_templates(pages) if templates is None else templates)
    pages_with_host = pages.select(
        "page_id", "url", "html", _extract_host().alias("host")
    )
    size_bytes = templates.agg(F.sum(octet_length(concat("host", "template")))).first()[
        0
    ]
    if (size_bytes or 0) <= broadcast_bytes:
        pages_with_template = pages_with_host.join(broadcast(templates), "host", "left")
    else:
        pages_with_template = salted_left_join(
            pages_with_host, templates, "host", "page_id"
        )
    get_role_parser = cache_per_worker(
        pages.sparkSession, lambda: lru_cache(_TEMPLATE_CACHE_SIZE)(_parse_token_roles)
    )

    def extract_article(page: bytes, template: bytes) -> str:
        nodes = parse(page.decode(errors="replace"))
        return main_text(nodes, fit_template(nodes, get_role_parser()(template)))

    text = make_text_udf(extract_article, "string")("html", "template")
    return pages_with_template.select("page_id", "url", text.alias("text"))


def _extract_host() -> Column:
    return lower(regexp_extract("url", _HOST_PATTERN, 1))


def _count_tokens(page: bytes) -> list[tuple]:
    """Return each token's first position, occurrence count and total subtree content length."""
    nodes = parse(page.decode(errors="replace"))
    subtree_chars, token_stats = [0] * len(nodes), {}
    for position in reversed(range(len(nodes))):
        node = nodes[position]
        subtree_chars[position] += 0 if node.furniture else len(node.text)
        if is_template_candidate(node, nodes):
            *_, count, total_chars = token_stats.get(node.token, (0, 0))
            token_stats[node.token] = (
                node.token,
                bool(node.tag),
                position,
                count + 1,
                total_chars + subtree_chars[position],
            )
        subtree_chars[node.parent] += subtree_chars[position]
    return list(token_stats.values())


def _parse_token_roles(template: bytes) -> dict[int, TokenRole]:
    return {
        member["token"]: TokenRole(
            class_index,
            rank,
            len(members),
            member["fewest"],
            member["most"],
            member["mean_chars"],
        )
        for class_index, members in enumerate(json.loads(template or b"[]"))
        for rank, member in enumerate(members)
    }
