"""Main text of web pages by wrapper induction.

The pages of a host are aligned with one page of that host, of middling length,
by simple tree matching. Text that stays the same in its place on nearly all of them belongs
to the template; what varies is content. Elements that HTML itself sets apart
(menus, forms, footers, scripts) are left out on every page, also where a host
has too few pages to compare.

A null or empty page has an empty text, a page with an unreadable address is
compared with no other, repeated pages count once for the template, and an
empty table gives an empty result.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.common import map_batches, saved
from podium.llm.dom import align, main_blocks, parse
from podium.sources.tables import scan_table

# A text is template when it is in its place on this share of at least so many different pages.
TEMPLATE_SHARE = 0.9
TEMPLATE_PAGES = 5


def _constant_texts(batches):
    """Texts of each page that its host's reference page has in the same place."""
    trees: dict[str, tuple] = {}
    for batch in batches:
        hosts, keys = [], []
        for host, page, reference in zip(*(batch[c].to_pylist() for c in ("host", "html", "reference")), strict=True):
            if host not in trees:
                if len(trees) >= 100:
                    trees.clear()
                trees[host] = parse(reference)
            (root, blocks), (other, others) = parse(page), trees[host]
            same = {
                blocks[i].key
                for a, b in align(root, other)[1]
                for i, j in zip(a.blocks, b.blocks, strict=False)
                if blocks[i].text == others[j].text and not blocks[i].aside
            }
            hosts += [host] * len(same)
            keys += same
        yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(keys, pa.int64())], ["host", "text_key"])


def host_templates(pages: DataFrame) -> DataFrame:
    """``host`` with the keys of its template's texts, for hosts whose template has text outside set-apart elements."""
    different = pages.filter("host is not null and html != ''").withColumn("form", F.xxhash64("html"))
    size = F.length("html")
    counts = different.groupBy("host").agg(F.count_distinct("form").alias("pages"), F.percentile_approx(size, 0.5).alias("middle"))
    counts = saved(counts.filter(F.col("pages") >= TEMPLATE_PAGES), "hosts")
    # A page of middling length, as the shortest may be a stub or an error page that no other resembles.
    typical = F.min_by("html", F.struct(F.abs(size - F.col("middle")), "page_id"))
    reference = different.join(counts, "host").groupBy("host").agg(typical.alias("reference"))
    compared = different.join(counts, "host").join(reference, "host")
    texts = map_batches(compared.select("host", "html", "reference"), _constant_texts, "host string, text_key long")
    constant = texts.groupBy("host", "text_key").count().join(counts, "host").filter(F.col("count") >= TEMPLATE_SHARE * F.col("pages"))
    return constant.groupBy("host").agg(F.collect_list("text_key").alias("template"))


def _main_text(batches):
    for batch in batches:
        texts = []
        for page, template in zip(batch["html"].to_pylist(), batch["template"].to_pylist(), strict=True):
            texts.append("\n\n".join(main_blocks(parse(page or "")[1], set(template or ()))))
        yield pa.RecordBatch.from_arrays(
            [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
            ["page_id", "url", "text", "n_chars"],
        )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Per row of ``pages`` (``page_id``, ``url``, ``html``): its main text, blocks parted by an empty line, and its length."""
    pages = pages.select("page_id", "url", "html").withColumn("host", F.lower(F.regexp_extract("url", "^[a-zA-Z]+://(?:[^/@]*@)?([^/:?#]+)", 1)))
    pages = pages.withColumn("host", F.when(F.col("host") != "", F.col("host")))
    templates = saved(host_templates(pages), "templates")
    return map_batches(
        pages.join(templates, "host", "left").select("page_id", "url", "html", "template"), _main_text,
        "page_id long, url string, text string, n_chars long",
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every stored page."""
    return extract_main_text(scan_table(spark, root, "pages"))
