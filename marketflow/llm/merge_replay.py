"""Byte-level BPE encoding and decoding by replaying merges over a corpus.

The distinct pre-tokens of a slice of the corpus are laid out in one symbol
array.  An inverted index maps each mergeable pair to the positions where it
stands.  Merges are taken in rank order; each one visits only its own
positions and updates only the pairs with the touched neighbours.  The ids of every document then follow from a
lookup of its pre-tokens.

The work needs no shuffle: every task encodes the slices it reads, and a lost
task is simply run again.
"""

from __future__ import annotations

import base64
import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from marketflow.llm.pair_merges import PairMerges
from marketflow.llm.pretokens import splitter
from marketflow.llm.tables import read_table, slices, text_of, vocabulary_bytes

#: How byte-level vocabularies of this family split text before merging.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Encoded pre-tokens that a Python process keeps for later slices.
KEPT_WORDS = 300_000


class MergeReplay:
    """Encodes pre-tokens by the ranks of a byte-level BPE vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        # Every way to put a token together from two others is a merge that makes it.
        pairs = [(ranks[t[:k]], ranks[t[k:]], r) for t, r in ranks.items() for k in range(1, len(t))
                 if t[:k] in ranks and t[k:] in ranks]
        left, right, made = np.array(pairs, dtype=np.int64).T
        self.merges = PairMerges(left, right, made, made)
        self.words: dict[str, bytes] = {}

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Each word's ids, as little-endian unsigned 32-bit integers."""
        ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
        symbol = self.of_byte[np.frombuffer(b"\0".join(words) + b"\0", dtype=np.uint8)]
        symbol[ends] = -1
        merged = self.merges.replay(symbol, ends)
        kept = merged >= 0
        stops = (4 * np.cumsum(kept)[ends]).tolist()
        ids = merged[kept].astype("<u4").tobytes()
        return [ids[a:b] for a, b in zip([0, *stops], stops)]

    def encode(self, texts: list[str], split) -> list[bytes]:
        """Each text's ids, as little-endian unsigned 32-bit integers."""
        pieces = [split(t) for t in texts]
        new = {w for p in pieces for w in p if w not in self.words}
        if len(self.words) + len(new) > KEPT_WORDS:
            self.words.clear()
            new = {w for p in pieces for w in p}
        rest = []
        for w in new:
            # A pre-token that is a token itself is taken whole, whatever its merges would give.
            whole = self.ranks.get(w.encode("utf-8"))
            if whole is None:
                rest.append(w)
            else:
                self.words[w] = whole.to_bytes(4, "little")
        if rest:
            self.words.update(zip(rest, self.encode_words([w.encode("utf-8") for w in rest])))
        return [b"".join(map(self.words.__getitem__, p)) for p in pieces]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@functools.lru_cache(maxsize=2)
def load_ranks(content: bytes) -> MergeReplay:
    """The encoder for a rank file's content: one token in base64 and its rank per line."""
    lines = (line.split() for line in content.splitlines() if line.strip())
    return MergeReplay({base64.b64decode(token): int(rank) for token, rank in lines})


def encode_documents(docs: DataFrame, ranks: bytes, *, text: str = "text", pattern: str = SPLIT_PATTERN,
                     keep: list[str] | None = None, decode: bool = False) -> DataFrame:
    """Encode every whole text of ``docs``.

    ``ranks`` is the content of a rank file.  The result has the columns
    ``keep`` (default: all but the text) and ``token_ids``, binary: the ids as
    little-endian unsigned 32-bit integers, the layout that training loaders
    map into memory.  With ``decode``, a binary column ``decoded`` holds the
    bytes that the ids decode to.

    A missing or empty text has no ids.  Repeated rows are encoded as often as
    they occur.  A column of ``keep`` named like a result column is an error.
    """
    keep = [c for c in docs.columns if c != text] if keep is None else keep
    if clash := {"token_ids", "decoded"} & set(keep):
        raise ValueError(f"column names taken by the result: {sorted(clash)}")
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    source = docs.select(*keep, text_of(text).alias("_text"))
    result = docs.select(*keep).schema.add("token_ids", "binary")
    if decode:
        result = result.add("decoded", "binary")

    def run(batches):
        coder, split = load_ranks(shared.value), splitter(pattern)
        for batch in batches:
            types = [batch.schema.field(c).type for c in keep]
            for rows in slices([batch], [*keep, "_text"], "_text"):
                *kept, texts = zip(*rows)
                ids = coder.encode(texts, split)
                columns = [pa.array(c, type=t) for c, t in zip(kept, types)] + [pa.array(ids, pa.binary())]
                if decode:
                    columns.append(pa.array(map(coder.decode, ids), pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, names=result.names)

    return source.mapInArrow(run, result)


def encode_corpus(spark: SparkSession, source_dir: str, vocabulary: str = "byte_bpe_multi_50k.tiktoken") -> DataFrame:
    """Encode and decode every document; per document the number of tokens and
    the SHA-256 of its ids and of the decoded bytes, to audit a tokenized corpus."""
    coded = encode_documents(read_table(spark, source_dir, "documents"), vocabulary_bytes(vocabulary),
                             keep=["doc_id"], decode=True)
    return coded.select("doc_id", F.expr("octet_length(token_ids) div 4").cast("long").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
