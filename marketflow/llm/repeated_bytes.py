"""Removal of repeated byte strings through suffix arrays of the places where texts agree.

A suffix array of a whole corpus would be many times its size.  Most text occurs
once, though, and a repeat of 100 bytes betrays itself: of the short strings in
it, the one with the lowest hash (its anchor) is the same wherever it stands.

1. Every text is cut into units, runs of window positions with a common anchor.
   Only anchors and fingerprints are shuffled.
2. Equal units are collapsed; all but the first are repeats as a whole.
3. Where different units share an anchor, the repeats begin or end inside them.
   Their texts, one of each, go into suffix arrays, and the maximal repeats found
   there are removed everywhere but at their first place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from marketflow.llm.repeat_intervals import maximal_repeats
from marketflow.llm.shingles import contents, mixed
from marketflow.llm.tables import read_table, text_of
from marketflow.operators.iterative import cut_lineage

#: Bytes of an anchor; a longer one is rarer by chance, a shorter one needs fewer units.
ANCHOR = 32
#: Bytes of text hashed at once, and bytes of text for each group of anchors.
SLICE, GROUP = 1_500_000, 24_000_000
#: Bytes in one suffix array, about; units with a common anchor are always in the same one.
INDEXED = 1_000_000

_BYTES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_ODD = np.random.default_rng(8).integers(1, 2**62, 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _sliced(batches, size: str):
    """Parts of the Arrow batches with about SLICE bytes of text each."""
    for batch in batches:
        part = np.cumsum(batch.column(size).to_numpy()) // SLICE
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def _window_hashes(flat: np.ndarray, lengths: tuple[int, int]) -> list[np.ndarray]:
    """Hashes of all strings of two given lengths, put together from doubled ones."""
    doubled, h, k = {1: _BYTES[flat]}, 1, 0
    while 2 * h <= max(lengths):
        x = doubled[h]
        doubled[2 * h] = x[:-h] * _ODD[k] + x[h:]
        h, k = 2 * h, k + 1
    out = []
    for length in lengths:
        total, at = np.zeros(max(0, len(flat) - length + 1), np.uint64), 0
        for h in sorted(doubled, reverse=True):
            if length & h or (h == max(doubled) and length >= 2 * h):
                total = total * _ODD[7] + doubled[h][at:at + len(total)]
                at += h
        out.append(mixed(total))
    return out


def units(flat: np.ndarray, at: np.ndarray, least: int) -> dict[str, np.ndarray]:
    """The units of texts that stand on end in ``flat`` and begin at ``at``.

    Arrays with an entry for each unit: ``doc`` (position in ``at``), ``start`` and
    ``last`` (its first and last window's place in the text), ``anchor`` and
    ``content``, a fingerprint of the bytes its windows cover."""
    n = len(flat) - least + 1
    if n < 1:
        return {k: np.zeros(0, np.int64) for k in ("doc", "start", "last", "anchor", "content")}
    short, window = _window_hashes(flat, (ANCHOR, least))
    # The lowest hash in each window and its place, the first of equal ones.
    lowest = (short & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(short), dtype=np.uint64)
    span, width = least - ANCHOR + 1, 1
    while 2 * width <= span:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    lowest = np.minimum(lowest[:n], lowest[span - width:span - width + n])
    place = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)
    valid = np.ones(n + 1, bool)
    for end in at[1:].tolist():
        valid[max(0, end - least + 1):end] = False  # these windows would cross into the next text
    valid[n] = False
    new = valid[:-1].copy()
    new[1:] &= (place[1:] != place[:-1]) | ~valid[:-2]
    start = np.flatnonzero(new)
    over = valid[:-1] & ~valid[1:]
    over[:-1] |= valid[:-2] & (place[1:] != place[:-1])
    last = np.flatnonzero(over)
    doc = np.searchsorted(at, start, side="right") - 1
    content = mixed(window[start] * _ODD[0] + window[last] * _ODD[1] + (last - start).astype(np.uint64))
    return {"doc": doc, "start": start - at[doc], "last": last - at[doc],
            "anchor": short[place[start]].view(np.int64), "content": content.view(np.int64)}


def _packed(bucket: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row for each bucket, with its part of every column as bytes."""
    order = np.argsort(bucket, kind="stable")
    found, cuts = np.unique(bucket[order], return_index=True)
    ends = [*cuts[1:].tolist(), len(bucket)]
    return pa.RecordBatch.from_arrays(
        [pa.array(found), *(_parts(c[order], cuts.tolist(), ends) for c in columns.values())], names=["bucket", *columns])


def _column(table: pa.Table, name: str, dtype=np.int64) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), dtype)


def _by_document(ids, rows, columns: dict[str, np.ndarray]) -> pa.Table:
    """One row for each document, with its part of every column as bytes."""
    order = np.lexsort((rows, ids))
    ids, rows = ids[order], rows[order]
    cuts = np.flatnonzero(np.append(True, (ids[1:] != ids[:-1]) | (rows[1:] != rows[:-1]))) if len(ids) else ids
    ends = [*cuts[1:].tolist(), len(ids)]
    return pa.table({"_id": pa.array(ids[cuts], pa.int64()), "_row": pa.array(rows[cuts], pa.int64())} | {
        k: _parts(x[order], cuts.tolist(), ends) for k, x in columns.items()})


def _parts(x: np.ndarray, begins: list[int], ends: list[int]) -> pa.Array:
    return pa.array([x[a:b].tobytes() for a, b in zip(begins, ends)], pa.binary())


def _collapsed(least: int):
    """Of each group of equal units, the spans to remove, and the firsts whose text must be compared."""

    def run(table: pa.Table) -> pa.Table:
        ids, rows, start, last, anchor, content = (
            _column(table, c, np.int32 if c in ("start", "last") else np.int64)
            for c in ("ids", "rows", "start", "last", "anchor", "content"))
        order = np.lexsort((start, rows, ids, content, anchor))
        ids, rows, start, last, anchor, content = (x[order] for x in (ids, rows, start, last, anchor, content))
        new_anchor = np.append(True, anchor[1:] != anchor[:-1])
        first = new_anchor | np.append(True, content[1:] != content[:-1])
        group = np.cumsum(new_anchor) - 1
        ask = first & (np.bincount(group, weights=first)[group] > 1)
        out = ~first | ask
        spans = np.stack([start, last + least], axis=1)[out].astype(np.int32)
        return _by_document(ids[out], rows[out], {"spans": spans, "asked": ask[out], "anchors": anchor[out]})

    return run


def _compared(least: int):
    """Spans to remove, from the maximal repeats in the units of a group of anchors."""

    def run(table: pa.Table) -> pa.Table:
        ids, rows, start, size, anchor = (_column(table, c, np.int32 if c in ("start", "size") else np.int64)
                                          for c in ("ids", "rows", "start", "size", "anchor"))
        text = _column(table, "text", np.uint8)
        begin = np.cumsum(size, dtype=np.int64) - size
        # Units with different anchors have no window in common, so parts of the group are indexed on their own.
        order = np.argsort(anchor, kind="stable")
        filled = np.cumsum(size[order], dtype=np.int64) - size[order]
        new = np.append(True, anchor[order][1:] != anchor[order][:-1])
        part = np.maximum.accumulate(np.where(new, filled, 0)) // INDEXED
        found = []
        for own in np.split(order, np.flatnonzero(np.diff(part)) + 1):
            length, piece = size[own], np.repeat(np.arange(len(own)), size[own])
            at = np.cumsum(length, dtype=np.int64) - length
            places = np.arange(len(piece))
            left = (at + length)[piece] - places
            for repeat, where in maximal_repeats(text[begin[own][piece] + places - at[piece]], left, places == at[piece], least):
                unit = own[piece[where]]
                begins = start[unit] + where - at[piece[where]]
                later = np.lexsort((begins, rows[unit], ids[unit]))[1:]  # the first occurrence stays
                found.append(np.stack([ids[unit], rows[unit], begins, begins + repeat], axis=1)[later])
        spans = np.concatenate(found) if found else np.zeros((0, 4), np.int64)
        return _by_document(spans[:, 0], spans[:, 1], {"spans": spans[:, 2:].astype(np.int32)})

    return run


def remove_repeats(docs: DataFrame, least: int = 100, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every byte that lies in a string of ``least`` bytes which also begins earlier.

    Earlier means in a row with a smaller id, or further left in the same text.
    Strings are judged on the input and never cross texts.  Returns one row per
    input row: the id, ``n_bytes`` of the text, ``spans`` (the removed runs, each with
    ``start`` and ``stop`` in bytes, in order and apart) and ``kept``, the remaining
    bytes, which need not be valid UTF-8.

    Ids are whole numbers.  Missing and empty texts have no bytes.  Missing ids count
    as the largest.  Rows that repeat both id and text count as one document and are
    treated alike.
    """
    content = text_of(text)
    source = docs.select(
        F.col(doc_id).alias("_doc"), F.coalesce(F.col(doc_id).cast("long"), F.lit(2**63 - 1)).alias("_id"),
        F.xxhash64(F.col(doc_id), content).alias("_row"), F.octet_length(content).cast("long").alias("_size"),
        content.alias("_text"))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(partitions, (source.agg(F.sum("_size")).first()[0] or 0) // GROUP)
    long_enough = source.where(F.col("_size") >= least)

    def cut(batches):
        for part in _sliced(batches, "_size"):
            found = units(*contents(part.column("_text")), least)
            if len(doc := found.pop("doc")):
                yield _packed((found["anchor"].view(np.uint64) % np.uint64(buckets)).astype(np.int64), {
                    "ids": part.column("_id").to_numpy()[doc], "rows": part.column("_row").to_numpy()[doc],
                    "start": found["start"].astype(np.int32), "last": found["last"].astype(np.int32),
                    "anchor": found["anchor"], "content": found["content"]})

    # Repeated rows are one document here.
    once = long_enough.select("_id", "_row", "_size", "_text")
    shared = cut_lineage(once.mapInArrow(
        cut, "bucket long, ids binary, rows binary, start binary, last binary, anchor binary, content binary")
        .groupBy("bucket").applyInArrow(_collapsed(least), "_id long, _row long, spans binary, asked binary, anchors binary"))

    def texts(batches):
        for part in _sliced(batches, "_size"):
            flat, at = contents(part.column("_text"))
            pieces = []
            for k, lists in enumerate(part.column("lists").to_pylist()):
                spans, ask, anchor = (np.frombuffer(b"".join(x[c] for x in lists), t) for c, t in
                                      (("spans", np.int32), ("asked", bool), ("anchors", np.int64)))
                spans, anchor = spans.reshape(-1, 2)[ask], anchor[ask]
                pieces.append((np.full(len(anchor), k), spans, anchor))
            doc, spans, anchor = (np.concatenate(x) for x in zip(*pieces))
            bucket = (anchor.view(np.uint64) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            doc, spans, anchor, bucket = doc[order], spans[order], anchor[order], bucket[order]
            size = spans[:, 1] - spans[:, 0]
            begin = at[doc] + spans[:, 0]
            found, cuts = np.unique(bucket, return_index=True)
            ends = [*cuts[1:].tolist(), len(bucket)]
            snippets = [b"".join(flat[begin[u]:begin[u] + size[u]].tobytes() for u in range(a, b))
                        for a, b in zip(cuts.tolist(), ends)]
            batch = _packed(bucket, {"ids": part.column("_id").to_numpy()[doc], "rows": part.column("_row").to_numpy()[doc],
                                     "start": np.ascontiguousarray(spans[:, 0]), "size": size, "anchor": anchor})
            yield batch.append_column("text", pa.array(snippets, pa.binary()))

    asked = shared.where(F.contains("asked", F.lit(b"\x01"))).groupBy("_id", "_row").agg(
        F.collect_list(F.struct("spans", "asked", "anchors")).alias("lists"))
    repeats = once.dropDuplicates(["_id", "_row"]).join(asked, ["_id", "_row"]).mapInArrow(
        texts, "bucket long, ids binary, rows binary, start binary, size binary, anchor binary, text binary").groupBy(
        "bucket").applyInArrow(_compared(least), "_id long, _row long, spans binary")

    whole = shared.select("_id", "_row", "spans", "asked").unionByName(repeats.withColumn("asked", F.lit(None).cast("binary")))
    marked = source.join(whole.groupBy("_id", "_row").agg(F.collect_list(F.struct("spans", "asked")).alias("lists")),
                         ["_id", "_row"], "left")
    result = StructType(docs.select(F.col(doc_id).alias("_doc")).schema.fields + StructType.fromDDL(
        "n_bytes long, spans array<struct<start:int,stop:int>>, kept binary").fields)
    run_type = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))

    def remove(batches):
        for part in _sliced(batches, "_size"):
            flat, at = contents(part.column("_text"))
            spans, kept = [], []
            for k, lists in enumerate(part.column("lists").to_pylist()):
                own, runs = flat[at[k]:at[k + 1]], _runs(lists or [])
                stay = np.ones(len(own), bool)
                for a, b in runs:
                    stay[a:b] = False
                spans.append([{"start": a, "stop": b} for a, b in runs])
                kept.append(own[stay].tobytes() if runs else own.tobytes())
            yield pa.RecordBatch.from_arrays(
                [part.column("_doc"), part.column("_size"), pa.array(spans, run_type), pa.array(kept, pa.binary())],
                names=result.names)

    return marked.select("_doc", "_size", "_text", "lists").mapInArrow(remove, result).withColumnRenamed("_doc", doc_id)


def _runs(lists: list[dict]) -> list[tuple[int, int]]:
    """The union of all spans that are not only asked about, as separate runs."""
    own = []
    for x in lists:
        spans = np.frombuffer(x["spans"], np.int32).reshape(-1, 2)
        own.append(spans if x["asked"] is None else spans[~np.frombuffer(x["asked"], bool)])
    runs: list[tuple[int, int]] = []
    for a, b in sorted(map(tuple, np.concatenate(own).tolist())) if own else []:
        if runs and a <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(b, runs[-1][1]))
        else:
            runs.append((a, b))
    return runs


def strip_corpus_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its bytes, how many of them repeat earlier text and in how many
    runs, and the SHA-256 of the rest."""
    cleaned = remove_repeats(read_table(spark, source_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return cleaned.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                          F.sha2("kept", 256).alias("kept_sha256"))
