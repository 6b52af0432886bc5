"""Removal of passages that occur earlier in the corpus.

Every byte inside a passage of 100 bytes that also starts earlier, in a
document with a smaller id or further up in the same one, is removed.

Anchors, chosen by content alone, mark where passages can be equal. An anchor
whose whole surroundings occur earlier is settled by their hash. For the
others the surroundings are gathered by anchor and an enhanced suffix array
gives their maximal repeats with all occurrences. An anchor with too many
different surroundings for one array has its passages compared by hash in a
grouped minimum instead, so no group has to fit into one task.

Null and empty texts, and texts under 100 bytes, lose nothing. Later copies of
a repeated document of 100 bytes or more lose everything, also under the same
id; documents without an id count as the last. An empty table gives an empty result; ``drop_repeats`` keeps extra columns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.llm.common import ROW, map_batches, numbered, plain_names, saved
from podium.llm.repeats import BEFORE, CONTEXT, LENGTH, WIDTH, anchors, maximal_repeats, padded
from podium.llm.shingles import mixed
from podium.sources.tables import scan_table

# Surroundings that one suffix array takes: about a million bytes.
ARRAY_CONTEXTS = 6000


def _texts(batch) -> Iterator[bytes]:
    for text in batch["text"].cast(pa.binary()):
        yield text.as_py() or b""


def _anchors(batches):
    for batch in batches:
        for part in (batch.slice(at, 256) for at in range(0, batch.num_rows, 256)):
            found = [anchors(text) for text in _texts(part)]
            at, gram, context = (np.concatenate(side) for side in zip(*found, strict=True))
            doc = np.repeat(part["doc_id"].to_numpy(zero_copy_only=False), [len(f[0]) for f in found])
            yield pa.RecordBatch.from_arrays(
                [pa.array(gram.view(np.int64)), pa.array(context.view(np.int64)), pa.array(doc), pa.array(at)],
                ["gram", "context", "doc_id", "at"],
            )


def _surroundings(batches):
    for batch in batches:
        for doc_id, text, marks in zip(batch["doc_id"].to_pylist(), _texts(batch), batch["marks"].to_pylist(), strict=True):
            data = padded(text).tobytes()
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([m["gram"] for m in marks], pa.int64()), pa.array([m["many"] for m in marks], pa.bool_()),
                    pa.array([doc_id] * len(marks), pa.int64()), pa.array([m["at"] for m in marks], pa.int64()),
                    pa.array([data[m["at"] : m["at"] + CONTEXT] for m in marks], pa.binary()),
                ],
                ["gram", "many", "doc_id", "at", "bytes"],
            )


def _joined(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> list[np.ndarray]:
    """Spans of the same documents that neither overlap nor touch."""
    if not len(doc):
        return [doc, start, end]
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    # Places of one document after those of the one before, with room for negative starts.
    shift = np.cumsum(np.concatenate(([0], doc[1:] != doc[:-1]))) * (int(end.max(initial=0)) + 2 * CONTEXT)
    reached = np.maximum.accumulate(end + shift)
    first = np.flatnonzero(np.concatenate(([True], (start + shift)[1:] > reached[:-1])))
    last = np.concatenate((first[1:], [len(doc)])) - 1
    return [doc[first], start[first], (reached - shift)[last]]


def _later_places(table: pa.Table) -> pa.RecordBatch:
    """What all but the first occurrence of each maximal repeat cover."""
    doc, at = table["doc_id"].to_numpy(), table["at"].to_numpy() - BEFORE
    contexts = np.frombuffer(b"".join(table["bytes"].to_pylist()), np.uint8).reshape(-1, CONTEXT)
    rows = []
    for length, places in maximal_repeats(contexts):
        context, offset = places // WIDTH, places % WIDTH
        length = min(length, CONTEXT - int(offset.max()))
        docs, starts = doc[context], at[context] + offset
        first = np.lexsort((starts, docs))[0]
        later = (docs != docs[first]) | (starts != starts[first])
        rows.append(np.stack([docs[later], starts[later], starts[later] + length]))
    spans = _joined(*np.concatenate(rows, axis=1)) if rows else np.empty((3, 0), np.int64)
    return pa.RecordBatch.from_arrays([pa.array(c) for c in spans], ["doc_id", "start", "end"])


def _repeats(batches):
    """Suffix arrays over as many whole anchor groups as fit; the rows come sorted by anchor."""
    rest = None
    for batch in (*batches, None):
        table = rest if batch is None else pa.Table.from_batches([batch])
        if batch is not None and rest is not None:
            table = pa.concat_tables([rest, table])
        if table is None or not table.num_rows:
            continue
        table = table.combine_chunks()
        gram = table["gram"].to_numpy()
        edges = np.flatnonzero(np.concatenate(([True], gram[1:] != gram[:-1], [True])))
        whole = edges if batch is None else edges[:-1]
        low = 0
        while low < whole[-1]:
            high = int(whole[max(np.searchsorted(whole, low + ARRAY_CONTEXTS, "right") - 1, np.searchsorted(whole, low, "right"))])
            yield _later_places(table.slice(low, high - low))
            low = high
        rest = table.slice(int(whole[-1]))


def _passages(batches):
    """Hash of each passage around an anchor."""
    for batch in batches:
        doc, at = (batch[c].to_numpy(zero_copy_only=False) for c in ("doc_id", "at"))
        data = np.frombuffer(b"".join(batch["bytes"].to_pylist()), np.uint8).reshape(-1, CONTEXT)
        for offset in range(BEFORE + 1):
            part = data[:, offset : offset + LENGTH]
            inside = (part != 0xFF).all(axis=1)
            key = np.zeros(len(part), np.uint64)
            for column in np.ascontiguousarray(part).view(np.uint32).T:
                key = mixed(key + column)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c[inside]) for c in (key.view(np.int64), doc, at - BEFORE + offset)], ["key", "doc_id", "start"]
            )


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Byte spans (``doc_id``, ``start``, ``end``) of ``docs`` that occur earlier; they may overlap and reach past the text.

    Each row needs a ``doc_id`` of its own.
    """
    docs = docs.select("doc_id", "text")
    found = map_batches(docs, _anchors, "gram long, context long, doc_id long, at long")
    same_gram = Window.partitionBy("gram")
    same_context = Window.partitionBy("gram", "context").orderBy("doc_id", "at")
    marks = saved(
        found.withColumn("copy", F.row_number().over(same_context))
        .withColumn("contexts", F.sum(F.when(F.col("copy") == 1, 1).otherwise(0)).over(same_gram))
        .filter("copy > 1 or contexts > 1").select("gram", "doc_id", "at", "copy", "contexts"),
        "anchors",
    )
    settled = marks.filter("copy > 1").select("doc_id", (F.col("at") - BEFORE).alias("start"), (F.col("at") + LENGTH).alias("end"))

    open_marks = marks.filter("copy = 1").groupBy("doc_id").agg(
        F.collect_list(F.struct("gram", "at", (F.col("contexts") > ARRAY_CONTEXTS).alias("many"))).alias("marks")
    )
    around = saved(
        map_batches(docs.join(open_marks, "doc_id"), _surroundings, "gram long, many boolean, doc_id long, at long, bytes binary"),
        "surroundings",
    )
    spans = "doc_id long, start long, end long"
    few = around.filter("not many").repartition("gram").sortWithinPartitions("gram")
    by_array = map_batches(few.select("gram", "doc_id", "at", "bytes"), _repeats, spans)

    passages = map_batches(around.filter("many").select("doc_id", "at", "bytes"), _passages, "key long, doc_id long, start long")
    first = passages.groupBy("key").agg(F.min(F.struct("doc_id", "start")).alias("first"))
    by_hash = passages.join(first, "key").filter(F.struct("doc_id", "start") != F.col("first")).select(
        "doc_id", "start", (F.col("start") + LENGTH).alias("end")
    )
    return settled.union(by_array).union(by_hash)


def merged(spans: list[dict] | None, size: int) -> list[tuple[int, int]]:
    """Disjoint, non-touching spans in order, cut to the text."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((max(s["start"], 0), min(s["end"], size)) for s in spans or ()):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


def without(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """``text`` with the spans cut out."""
    edges = [0, *(edge for span in spans for edge in span), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))


def _measured(batches):
    for batch in batches:
        rows = []
        for text, spans in zip(_texts(batch), batch["spans"].to_pylist(), strict=True):
            cut = merged(spans, len(text))
            kept = without(text, cut)
            rows.append((len(text), len(text) - len(kept), len(cut), hashlib.sha256(kept).hexdigest()))
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], *(pa.array(c, k) for c, k in zip(columns, [pa.int64()] * 3 + [pa.string()], strict=True))],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
        )


def _cut(batches):
    for batch in batches:
        texts = [
            without(text, merged(spans, len(text))).decode("utf-8", "ignore") if spans else original.as_py()
            for original, text, spans in zip(batch["text"], _texts(batch), batch["spans"].to_pylist(), strict=True)
        ]
        at = batch.schema.get_field_index("text")
        batch = batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))
        yield batch.select([c for c in batch.schema.names if c != "spans"])


def _with_spans(docs: DataFrame) -> DataFrame:
    rows = numbered(docs.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text")))
    spans = repeated_spans(rows.select(F.col(ROW).alias("doc_id"), "text"))
    by_row = spans.groupBy(F.col("doc_id").alias(ROW)).agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    return rows.join(by_row, ROW, "left").drop(ROW)


def measure_repeats(docs: DataFrame) -> DataFrame:
    """Per document: its bytes, those removed, in how many runs, and a digest of what is left."""
    return map_batches(
        _with_spans(docs.select("doc_id", "text")), _measured,
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string",
    )


def drop_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without the repeated passages in ``text``; characters cut in half are dropped whole."""
    named = plain_names(docs)
    spanned = _with_spans(named).select(*named.columns, "spans")
    return map_batches(spanned, _cut, named.schema).toDF(*docs.columns)


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Repeated passages of every stored document."""
    return measure_repeats(scan_table(spark, root, "documents"))
