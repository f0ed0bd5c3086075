"""Main text extraction from web pages using per-host wrapper induction."""

import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, length
from xxhash import xxh3_64_hexdigest

from tracklake.llm import dom, wrappers
from tracklake.llm.arrays import bounded_slices, limit_batch_size, make_text_udf
from tracklake.operators.frames import derive, summarise
from tracklake.operators.joins import skew_safe_join
from tracklake.operators.ranking import first_per_key
from tracklake.scratch import Workspace, materialise

# A cohort (pages whose trees are aligned together) is full at this many pages or characters.
COHORT_PAGES = 32
COHORT_CHARS = 8 << 20
# Only hosts with more than 1/N of all pages are salted, which caps the number of salted hosts at N.
MAX_SALTED_HOSTS = 100_000

_HOST_EXPR = r"lower(regexp_extract(url, r'^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)', 1))"
_MARK_TYPE = pa.struct(
    {"number": pa.int32(), "slot": pa.int64(), "text": pa.int64(), "needed": pa.int32()}
)
_MARKED_PAGE_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "draw": pa.int64(),
        "voter": pa.int64(),
        "marks": pa.list_(_MARK_TYPE),
    }
)
_OUTPUT_BATCH_ROWS = 1024
_PAGE_KEY = ["host", "draw"]


def _split_into_cohorts(
    pages: Iterable[dict], cohort_size: int
) -> Iterator[list[dict]]:
    """Yield consecutive cohorts of bounded size, merging any remainder into the last one."""
    previous, current, char_count = [], [], 0
    for page in pages:
        current.append(page)
        char_count += page["chars"]
        if len(current) >= cohort_size or char_count >= COHORT_CHARS:
            if previous:
                yield previous
            previous, current, char_count = current, [], 0
    if previous or current:
        yield previous + current


def _build_outlines(pages: pa.Array) -> pa.Array:
    """Serialise each page's tree with its texts replaced by hashes, as alignment needs no more."""
    outlines = []
    for tree in map(wrappers.read_page, pages.to_pylist()):
        for node in tree.walk():
            node.blocks = [
                dom.Block(block.number, xxh3_64_hexdigest(block.text.encode()), 0)
                for block in node.blocks
            ]
        outlines.append(dom.serialise(tree))
    return pa.array(outlines, pa.binary())


def _serialise_trees(pages: pa.Array) -> pa.Array:
    trees = map(wrappers.read_page, pages.to_pylist())
    return pa.array([zlib.compress(dom.serialise(tree)) for tree in trees], pa.binary())


def _mark_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_marked_pages() -> Iterator[dict]:
        pages = (page for batch in batches for page in batch.to_pylist())
        for (host, _), host_pages in groupby(pages, itemgetter("host", "salt")):
            for cohort in _split_into_cohorts(host_pages, COHORT_PAGES):
                trees = [dom.deserialise(page["outline"]) for page in cohort]
                for page, tree, occurrences in zip(
                    cohort, trees, wrappers.list_block_occurrences(trees, host)
                ):
                    yield page | {
                        "voter": wrappers.voter(tree, host),
                        "marks": occurrences,
                    }

    return (
        pa.RecordBatch.from_pylist(rows, _MARKED_PAGE_SCHEMA)
        for rows in _split_into_cohorts(iter_marked_pages(), _OUTPUT_BATCH_ROWS)
    )


def _align_pages(keyed_pages: DataFrame) -> DataFrame:
    """Return each page's block occurrences (``marks``) and deduplication key (``voter``)."""
    pages_per_salt = max(COHORT_PAGES, -(-keyed_pages.count() // MAX_SALTED_HOSTS))
    salted_hosts = summarise(
        keyed_pages, ["host"], salts=f"count(*) div {pages_per_salt}"
    ).filter("salts > 1")
    outlines = keyed_pages.join(broadcast(salted_hosts), "host", "left").select(
        *_PAGE_KEY,
        expr("pmod(draw, coalesce(salts, 1)) AS salt"),
        length("html").alias("chars"),
        make_text_udf(lambda: _build_outlines, "binary")("html").alias("outline"),
    )
    sorted_outlines = outlines.repartition("host", "salt").sortWithinPartitions(
        "host", "salt", "draw"
    )
    return sorted_outlines.mapInArrow(
        _mark_pages,
        "host string, draw bigint, voter bigint, "
        "marks array<struct<number int, slot bigint, text bigint, needed int>>",
    )


def _find_template_blocks(keyed_pages: DataFrame) -> DataFrame:
    """Return the numbers of the host-wide template blocks (``constant``) for each page with any."""
    with Workspace(keyed_pages.sparkSession) as workspace:
        aligned_pages = workspace.store(_align_pages(keyed_pages))
        page_blocks = aligned_pages.select(
            *_PAGE_KEY, "voter", "marks.slot", "marks.text", "marks.needed"
        )
        unique_pages = first_per_key(page_blocks, ["host", "voter"], ["draw"])
        # An extra entry with null text counts the page towards the slot's total.
        text_entries = "arrays_zip(slot, text, needed)"
        slot_entries = f"transform({text_entries}, m -> struct(m.slot, bigint(NULL) AS text, m.needed))"
        occurrences = unique_pages.selectExpr(
            f"inline(array_union({text_entries}, {slot_entries}))"
        )
        page_counts = summarise(
            occurrences, ["slot", "text", "needed"], pages="count(*)"
        )
        page_counts = workspace.store(page_counts.filter("pages >= needed"))
        slot_totals = page_counts.filter("text IS NULL").selectExpr(
            "slot", "pages AS filling"
        )
        text_counts = skew_safe_join(
            page_counts.filter("text IS NOT NULL"), slot_totals, ["slot"], "inner"
        )
        template_texts = text_counts.filter(
            f"pages >= {wrappers.BOILERPLATE_THRESHOLD} * filling"
        )
        blocks = aligned_pages.selectExpr(*_PAGE_KEY, "inline(marks)")
        template_blocks = skew_safe_join(
            blocks, workspace.store(template_texts), ["slot", "text"], "left_semi"
        )
        return materialise(
            summarise(template_blocks, _PAGE_KEY, constant="collect_set(number)")
        )


def _extract_content(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in (batch[row_slice] for row_slice in bounded_slices(batch["tree"])):
            texts = [
                wrappers.content(
                    dom.deserialise(zlib.decompress(tree)), set(template_blocks or ())
                )
                for tree, template_blocks in zip(
                    chunk["tree"].to_pylist(), chunk["constant"].to_pylist()
                )
            ]
            id_columns = chunk.select(["page_id", "url"])
            yield id_columns.append_column("text", pa.array(texts, pa.string()))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and the main ``text`` extracted from its ``html``.

    Each host's pages are assigned to cohorts by hash, and the trees in each cohort are aligned.
    Text that is constant in its slot across the whole host is treated as template. Variable slots
    whose markup indicates boilerplate (menus, adverts, comments and so on) are excluded, and the
    region containing the rest is the article. Its blocks are decoded, trimmed and joined with
    newlines in document order. All pages are used, and each is parsed twice so that its text is
    shuffled at most once. Large hosts are salted to spread them across all tasks.

    If a page is the only one on its host, or its URL is null or has no host, only its own markup is
    used. Null or empty HTML produces empty text. Duplicate pages each get a row but do not cause
    their text to be classified as template. Other columns are ignored, and empty input produces an
    empty result.
    """
    limit_batch_size(pages.sparkSession)
    keyed_pages = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "coalesce(html, '') AS html",
        f"nullif({_HOST_EXPR}, '') AS host",
        "xxhash64(page_id, url, html) AS draw",
    )
    template_blocks = _find_template_blocks(keyed_pages.filter("host IS NOT NULL"))
    parsed = keyed_pages.withColumn(
        "tree", make_text_udf(lambda: _serialise_trees, "binary")("html")
    )
    with_template = parsed.drop("html").join(template_blocks, _PAGE_KEY, "left")
    return with_template.drop(*_PAGE_KEY).mapInArrow(
        _extract_content, "page_id bigint, url string, text string"
    )
